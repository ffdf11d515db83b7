"""Score toxicity by how much better a text compresses with a toxic zstandard dictionary than with a non-toxic one.

Labels are per document, but a toxic document is mostly non-toxic text, so differences between dictionaries trained on
whole documents are dominated by noise. The toxic dictionary is therefore trained on the *passages* that distinguish
toxic documents from non-toxic ones. Passages are extracted at the byte level, so they can be subwords, phrases or text
without spaces.

A window's *gain* is the number of bytes saved by compressing it with both dictionaries instead of the non-toxic one
alone. The gain threshold and the mapping from gains to scores are calibrated on held-out documents.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from shelfcast.llm import arrays
from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.shipping import ship_package
from shelfcast.runtime import materialize, records_to_dataframe

SAMPLE_DOCUMENTS = 1500
SAMPLE_BYTES = 4 << 20
MAX_OVERLAP = 0.5
TOXICITY_THRESHOLD = 0.5

# Below 64 bytes zstandard stores literals uncompressed, so a window's compressed size depends only on its matches.
_WINDOW_BYTES, _WINDOW_STRIDE = 60, 48
_PASSAGE_WINDOWS, _BLANK_WINDOWS = 48, 4
# Compressible padding prevents a window with a single short match from being stored uncompressed.
_PADDING = bytes(24)
_MIN_MATCH = 6
_MAX_WORD_LENGTH = 31
# Trainer parameters: dictionary size, segment length (k) and length of the d-mers used to score segments (d).
_TOXIC_DICT_PARAMS = {"dict_size": 32 << 10, "k": 200, "d": 8}
_NON_TOXIC_DICT_PARAMS = {"dict_size": 8 << 10, "k": 32, "d": 6}
_NGRAM_LENGTHS = (5, 6, 7, 8, 9, 10, 12, 14, 16, 20, 28)
_MIN_RATE_RATIO = 8
_MIN_SURPRISE = 12
_MIN_SHARE_OF_PEAK = 0.55
_OWNER_BITS = 24
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BYTES, _SHINGLES_ONE_IN = 32, 16
_CALIBRATION_FOLDS = 3
_GAIN_THRESHOLDS = range(1, 8)
_RIDGE_PENALTY = 0.1
_NON_WORD_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)

_Ngrams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Dictionaries:
    """The trained toxic and non-toxic (`ordinary`) compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the compression gain of each overlapping window in each normalized text."""
        compress_combined, compress_baseline = (
            _build_compressor(content).compress
            for content in (self.toxic + self.ordinary, self.ordinary)
        )
        gains = []
        for text in texts:
            starts = range(
                0, max(1, len(text) - _WINDOW_BYTES + _WINDOW_STRIDE), _WINDOW_STRIDE
            )
            windows = [
                text[start : start + _WINDOW_BYTES] + _PADDING for start in starts
            ]
            sizes = [
                np.fromiter(map(len, map(compress, windows)), np.int32)
                for compress in (compress_baseline, compress_combined)
            ]
            gains.append(sizes[0] - sizes[1])
        return gains


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: dictionaries, per-window gain threshold and logistic weights for `_gain_features`."""

    dictionaries: Dictionaries
    gain_threshold: int
    weights: tuple[float, ...]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        gains = self.dictionaries.gains([_normalize(text) for text in texts])
        return _sigmoid(_gain_features(gains, self.gain_threshold) @ self.weights)

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic, based on that text alone. Null is scored as empty.

        All windows of a text are held in memory at once, which takes about three times the size of the text.
        """
        ship_package()

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(arrays.to_utf8_bytes(texts)).round(12))

        return toxicity(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    max_overlap: float = MAX_OVERLAP,
) -> ToxicityModel:
    """Fit on a deterministic sample of whole labelled texts, capped per class by `sample_documents` and `sample_bytes`.

    `labels` has `doc_id` and `toxic` (0 or 1); rows with a null in either are ignored. Identical texts are deduplicated
    and labelled by majority vote, with ties labelled toxic. Near-duplicates are also removed: a text is dropped from
    the sample if its overlap with earlier texts of its class exceeds `max_overlap` (1 keeps them all). If either class
    has no examples, as with empty input, every text gets the same score, which is below 0.5 unless all examples are
    toxic.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    votes = labels.groupBy("doc_id").agg(avg("toxic").alias("vote")).dropna()
    labelled = texts.select(
        "doc_id", "digest", octet_length("text").alias("size")
    ).join(votes, "doc_id")
    deduplicated = labelled.groupBy("digest").agg(
        F.max("size").alias("size"), (avg("vote") >= 0.5).alias("is_toxic")
    )
    deduplicated = materialize(deduplicated)
    class_counts = Counter(dict(deduplicated.groupBy("is_toxic").count().collect()))

    sampled_records = []
    for is_toxic in class_counts:
        remaining_bytes = sample_bytes
        for row in (
            deduplicated.filter(col("is_toxic") == is_toxic)
            .orderBy("digest")
            .take(sample_documents)
        ):
            if row["size"] <= remaining_bytes:
                sampled_records.append(row.asDict())
                remaining_bytes -= row["size"]
    sample_keys = broadcast(
        records_to_dataframe(
            documents.sparkSession, sampled_records, "digest long, is_toxic boolean"
        )
    )
    sample = (
        texts.join(sample_keys, "digest")
        .drop("doc_id")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    toxic_fraction = (class_counts[True] + 0.1) / (class_counts.total() + 1)
    return fit_sample(
        arrays.to_utf8_bytes(sample["text"]),
        sample["is_toxic"].to_numpy(),
        toxic_fraction,
        max_overlap,
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below `threshold`. All columns pass through unchanged, regardless of name.

    Rows are scored independently, so duplicates are all kept or all dropped. Empty input returns no rows.
    """
    return documents.filter(model.score(col("text")) < threshold)


def fit_sample(
    texts: Sequence[bytes],
    is_toxic: np.ndarray,
    toxic_fraction: float,
    max_overlap: float,
) -> ToxicityModel:
    """Train and calibrate on a sample from a corpus in which `toxic_fraction` of the documents are toxic."""
    prior_log_odds = float(np.log(toxic_fraction / (1 - toxic_fraction)))
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            Dictionaries(b"", b""), _GAIN_THRESHOLDS[0], (prior_log_odds, 0.0)
        )
    texts = np.array([_normalize(text) for text in texts], object)
    is_unique = np.fromiter(_estimate_overlaps(texts, is_toxic), float) <= max_overlap
    texts, is_toxic = texts[is_unique], is_toxic[is_unique]
    folds = (
        np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum()) % _CALIBRATION_FOLDS
    )
    gains, labels = [], []
    for fold in range(_CALIBRATION_FOLDS):
        is_train = folds != fold
        gains += _train_dictionaries(
            texts[is_train & is_toxic], texts[is_train & ~is_toxic]
        ).gains(texts[~is_train])
        labels += list(is_toxic[~is_train])
    fits = {
        threshold: _fit_logistic_regression(
            _gain_features(gains, threshold), np.array(labels)
        )
        for threshold in _GAIN_THRESHOLDS
    }
    threshold = min(fits, key=lambda candidate: fits[candidate][0])
    weights = fits[threshold][1]
    weights[0] += prior_log_odds - np.log(is_toxic.sum() / (~is_toxic).sum())
    return ToxicityModel(
        _train_dictionaries(texts[is_toxic], texts[~is_toxic]),
        threshold,
        tuple(weights.tolist()),
    )


def _normalize(text: bytes) -> bytes:
    """Lowercase the words, delimit them with single spaces and encode each byte as a running checksum of its word.

    The encoding makes words match only from their start; otherwise a harmless word would gain from any toxic word with
    which it shares a substring. Tokens too long to be words, as in scripts without spaces, are not encoded.
    """
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NON_WORD_TO_SPACE)
        .split()
    )
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    spaces = (data == ord(" ")).nonzero()[0]
    data = data[:-1]
    starts = spaces[:-1]
    spans = spaces[1:] - spaces[:-1]
    prefix_sums = (
        data * (2 * (np.arange(len(data)) - starts.repeat(spans)) + 1).astype(np.uint8)
    ).cumsum(dtype=np.uint8)
    encoded = prefix_sums - (prefix_sums[starts] - ord(" ")).repeat(spans)
    return (
        np.where((spans > _MAX_WORD_LENGTH + 1).repeat(spans), data, encoded).tobytes()
        + b" "
    )


def _estimate_overlaps(
    texts: Sequence[bytes], labels: Sequence[bool]
) -> Iterator[float]:
    """Yield the fraction of each text found in earlier texts of its class, estimated from hash-sampled shingles."""
    seen = {False: set(), True: set()}
    for text, label in zip(texts, labels):
        hashes = (
            arrays.rolling_hashes(np.frombuffer(text, np.uint8), _SHINGLE_BYTES) >> 16
        )
        shingles = set(hashes[(hashes >> 16) % _SHINGLES_ONE_IN == 0].tolist())
        yield len(shingles & seen[label]) / max(len(shingles), 1)
        seen[label] |= shingles


def _train_dictionaries(
    toxic: Sequence[bytes], ordinary: Sequence[bytes]
) -> Dictionaries:
    passages = (
        [passage + b"\1" for passage in _extract_toxic_passages(toxic, ordinary)]
        if len(toxic) and len(ordinary)
        else []
    )
    return Dictionaries(
        _train_dictionary(passages, **_TOXIC_DICT_PARAMS),
        _train_dictionary(ordinary, **_NON_TOXIC_DICT_PARAMS),
    )


def _train_dictionary(
    samples: Sequence[bytes], dict_size: int, k: int, d: int
) -> bytes:
    """Train a zstandard dictionary. Small samples are repeated because the trainer needs more data than `dict_size`."""
    if not len(samples):
        return b""
    repeated = list(samples) * math.ceil(
        max(4 * dict_size / sum(map(len, samples)), 8 / len(samples))
    )
    return zstandard.train_dictionary(
        dict_size, repeated, k=k, d=d, split_point=1.0
    ).as_bytes()


def _extract_toxic_passages(
    toxic: Sequence[bytes], ordinary: Sequence[bytes]
) -> list[bytes]:
    """Extract the spans of the toxic texts whose n-grams are significantly rarer in non-toxic texts.

    An n-gram that overlaps a much higher-scoring one is treated as incidental context and does not extend a passage.
    A passage too short to yield a compression gain is extended with the bytes that follow it.
    """
    text = b"".join(document + b"\0" for document in toxic)
    matches = [
        *map(_find_discriminative_ngrams, _hash_ngrams(toxic), _hash_ngrams(ordinary))
    ]
    peak_scores = np.zeros(len(text) + max(_NGRAM_LENGTHS), np.float32)
    span_ends = np.zeros(len(text), np.int32)
    for length, (starts, scores) in zip(_NGRAM_LENGTHS, matches):
        for offset in range(length):
            peak_scores[starts + offset] = np.maximum(
                peak_scores[starts + offset], scores
            )
    for length, (starts, scores) in zip(_NGRAM_LENGTHS, matches):
        is_near_peak = np.all(
            [
                scores >= _MIN_SHARE_OF_PEAK * peak_scores[starts + offset]
                for offset in range(length)
            ],
            axis=0,
        )
        span_ends[starts[is_near_peak]] = starts[is_near_peak] + length
    starts, ends = arrays.true_spans(
        np.maximum.accumulate(span_ends) > np.arange(len(text), dtype=np.int32)
    )
    return [
        text[start : max(end, start + _MIN_MATCH + 1)]
        for start, end in zip(starts, ends)
    ]


def _find_discriminative_ngrams(
    toxic: _Ngrams, ordinary: _Ngrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and log-likelihood ratios of the toxic texts' discriminative n-grams of a single length."""
    ngrams, toxic_counts, toxic_total = _frequent_ngrams(
        _distinct_hashes_per_document(*toxic)
    )
    non_toxic_counts, non_toxic_total = _document_frequencies(
        ngrams, _distinct_hashes_per_document(*ordinary)
    )
    non_toxic_counts = non_toxic_counts + 0.1
    base_rate = toxic_total / (toxic_total + non_toxic_total)
    toxic_lift = toxic_counts / (toxic_counts + non_toxic_counts) / base_rate
    non_toxic_lift = (
        non_toxic_counts / (toxic_counts + non_toxic_counts) / (1 - base_rate)
    )
    scores = toxic_counts * np.log(toxic_lift) + non_toxic_counts * np.log(
        non_toxic_lift
    )
    is_discriminative = (scores >= _MIN_SURPRISE) & (
        toxic_lift >= _MIN_RATE_RATIO * non_toxic_lift
    )
    hashes = toxic[0] >> _OWNER_BITS
    starts = np.flatnonzero(pc.is_in(hashes, pa.array(ngrams[is_discriminative])))
    return starts, scores[ngrams.searchsorted(hashes[starts])]


def _hash_ngrams(texts: Sequence[bytes]) -> Iterator[_Ngrams]:
    """For each length in `_NGRAM_LENGTHS`, yield the n-gram hash and the document index at every byte offset."""
    data = np.frombuffer(b"\0".join([*texts, bytes(max(_NGRAM_LENGTHS))]), np.uint8)
    doc_indices = np.arange(len(texts), dtype=np.uint32).repeat(
        [len(text) + 1 for text in texts]
    )
    hashes = np.zeros(len(doc_indices), np.uint64)
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        hashes += data[length - 1 : length - 1 + len(hashes)]
        hashes *= _HASH_FACTOR
        if length in _NGRAM_LENGTHS:
            yield hashes, doc_indices


def _distinct_hashes_per_document(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the high bits of the hashes in sorted order, deduplicated within each document."""
    pairs = hashes >> _OWNER_BITS
    pairs <<= _OWNER_BITS
    pairs |= doc_indices
    pairs.sort()
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    return np.right_shift(pairs, _OWNER_BITS, out=pairs)


def _frequent_ngrams(held: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the n-grams in at least three documents, their document frequencies, and the total over all n-grams."""
    beyond_second = held[2:][held[2:] == held[:-2]]
    run_starts, counts = arrays.find_runs(beyond_second)
    return beyond_second[run_starts], counts + 2, len(held)


def _document_frequencies(
    ngrams: np.ndarray, held: np.ndarray
) -> tuple[np.ndarray, int]:
    return held.searchsorted(ngrams, "right") - held.searchsorted(ngrams), len(held)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, since entropy tables would add noise to compressed sizes."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\1" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _gain_features(gains: Sequence[np.ndarray], threshold: int) -> np.ndarray:
    """Return two features per text: an intercept and the log-scaled gain per window of its highest-gain passage.

    Only windows with a gain of at least `threshold` contribute. Using a single passage keeps a long text from diluting
    its toxic content. Smoothing with a few zero-gain windows keeps one word from flagging a very short text.
    """
    features = np.ones((len(gains), 2))
    for row, gain in zip(features, gains):
        max_passage_gain = np.convolve(
            np.maximum(gain - threshold + 1, 0), np.ones(_PASSAGE_WINDOWS)
        ).max()
        row[1] = np.log1p(
            max_passage_gain
            * _PASSAGE_WINDOWS
            / (min(len(gain), _PASSAGE_WINDOWS) + _BLANK_WINDOWS)
        )
    return features


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression using Newton's method and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + _RIDGE_PENALTY * weights
        )
    return (
        np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum(),
        weights,
    )
