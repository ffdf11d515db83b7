"""License detection: find candidates with MinHash LSH over sliding windows, then verify by shingle containment.

A shingle is a bigram of `normalized_words`. A passage that contains most of a template's shingles in order must
contain a contiguous run of them, a *fragment*, whose length follows from the pigeonhole principle. Windows overlap so
that every fragment fits entirely in one. This gives a lower bound on their Jaccard similarity, which determines the
number of LSH bands.
"""

import math
import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.corpus import join_annotations, document_key, normalized_words
from shelfcast.llm.license_templates import standard_templates
from shelfcast.runtime import records_to_dataframe

MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
ROWS_PER_BAND = 2
# The index has one row per template word and band. This limit keeps it under 200 MB so it can be broadcast.
INDEX_CHARACTERS = 1 << 16

_MAX_FRAGMENT_SHINGLES = WINDOW_SHINGLES - WINDOW_STRIDE + 1
_HASH_MASK = (1 << 31) - 1
_MATCH_FIELDS = ("license", "containment", "first_word", "end_word")


class _TemplateShard(NamedTuple):
    """A template shard: holds the full text, but indexes only the fragments where `offset % parts == part`."""

    template: int
    license: str
    wording: str
    part: int
    parts: int


def band_count(similarity: float, miss_probability: float) -> int:
    """Return the minimum number of bands for a false negative rate of at most `miss_probability` at `similarity`."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return one row per document and detected license: `doc_id`, `license`, `containment`, `first_word`, `end_word`.

    `templates` are (license, text) pairs with at least two words of text. A passage matches if it contains at least
    `min_containment` of a template's distinct shingles; the LSH false negative rate is at most `miss_probability`.
    If related licenses match the same passage, the best match is kept, including ties. Spans are zero-based offsets
    into `normalized_words`, where a name like GPLv3 counts as three words.

    Documents are scanned once per `INDEX_CHARACTERS` of template text, and only candidate passages are shuffled.
    Null and empty texts have no matches. Duplicate rows are reported once, but different texts with the same or a null
    `doc_id` are reported separately. All words of a text are held in memory at once. Other columns are ignored, and
    empty input returns no rows.
    """
    matches = _find_matches(documents, templates, min_containment, miss_probability)
    return matches.select("document.doc_id", inline("matches"))


def list_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return each input row's `doc_id`, the sorted `licenses` in its text, and their `matches` (see `scan_licenses`).

    Texts without a license get empty arrays. `doc_id` may be duplicated or null.
    """
    annotated = join_annotations(
        documents,
        _find_matches(documents, templates, min_containment, miss_probability),
    )
    matches = coalesce("matches", array())
    return annotated.select(
        "document.doc_id",
        matches["license"].alias("licenses"),
        matches.alias("matches"),
    )


def _find_matches(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None,
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    """Return the `matches` for each `document` with at least one match."""
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment must lie in (0, 1] and miss_probability in (0, 1)."
        )
    # Use a generator to compute the key once per text. Spark would defer a plain column and evaluate it per passage.
    words = documents.select(
        inline(array(struct(document_key(), _tokenize(col("text")).alias("words"))))
    )
    matches = None
    for batch in _index_batches(
        standard_templates() if templates is None else templates
    ):
        templates_df = _prepare_templates(
            documents.sparkSession, batch, min_containment
        )
        min_fragment_size = templates_df.agg(F.min("fragment_size")).first()[0]
        if not min_fragment_size:
            raise ValueError(
                "There must be a template, and each needs at least two words."
            )
        bands = _explode_bands(
            band_count(min_fragment_size / WINDOW_SHINGLES, miss_probability)
        )
        verified = _verify_candidates(
            _find_candidates(words, _build_lsh_index(templates_df, bands), bands),
            templates_df,
            min_containment,
        )
        matches = verified if matches is None else matches.unionByName(verified)
    return _select_best_matches(matches)


def _tokenize(text: Column) -> Column:
    """Return `normalized_words`, splitting names like GPLv3 into "GPL v 3" so they have enough shingles to match."""
    return normalized_words(regexp_replace(text, "(?i)gpl ?v(?=[0-9])", "gpl v "))


def _index_batches(templates: Sequence[tuple[str, str]]) -> list[list[_TemplateShard]]:
    """Batch templates to bound the index size. An oversized template's fragments are sharded across batches."""
    batches, capacity = [[]], INDEX_CHARACTERS
    for license_id, text in templates:
        num_shards = max(1, math.ceil(len(text) / INDEX_CHARACTERS))
        for shard_id in range(num_shards):
            if len(text) / num_shards > capacity:
                batches.append([])
                capacity = INDEX_CHARACTERS
            batches[-1].append(
                _TemplateShard(len(batches[-1]), license_id, text, shard_id, num_shards)
            )
            capacity -= len(text) / num_shards
    return batches


def _shingles(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return array_distinct(
        array_compact(zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b)))
    )


def _shingle_hash(position: Column) -> Column:
    return xxhash64(get("words", position), get("words", position + 1)).bitwiseAND(
        _HASH_MASK
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[_TemplateShard], min_containment: float
) -> DataFrame:
    """Build the template DataFrame with `words`, `shingles`, `slack` (missing shingles allowed) and `fragment_size`."""
    schema = "template int, license string, wording string, part int, parts int"
    df = records_to_dataframe(
        spark, [shard._asdict() for shard in templates], schema
    ).coalesce(1)
    df = df.withColumn("words", _tokenize(col("wording"))).drop("wording")
    df = df.withColumn("shingles", _shingles(col("words")))
    min_shingles = ceil(F.round(F.size("shingles") * min_containment, 9)).cast("int")
    slack = F.size("shingles") - min_shingles
    fragment_size = least(
        ceil(min_shingles / (slack + 1)).cast("int"), lit(_MAX_FRAGMENT_SHINGLES)
    )
    return df.withColumns({"slack": slack, "fragment_size": fragment_size})


def _explode_bands(count: int) -> Column:
    """Return a generator column with one row per band, holding the odd factor and the shift of each permutation."""
    random_bits = random.Random(0).getrandbits
    names = [
        f"{param}_{row}"
        for row in range(ROWS_PER_BAND)
        for param in ("factor", "shift")
    ]
    bands = [
        struct(*(lit(random_bits(31) | 1).cast("long").alias(name) for name in names))
        for _ in range(count)
    ]
    return inline(array(*bands))


def _band_key(hashes: Sequence[Column]) -> Column:
    """Combine the MinHash values of `hashes` for the row's band into one join key. Null hashes are skipped."""
    min_hashes = [
        least(
            *(
                (value * col(f"factor_{row}") + col(f"shift_{row}")).bitwiseAND(
                    _HASH_MASK
                )
                for value in hashes
            )
        )
        for row in range(ROWS_PER_BAND)
    ]
    return xxhash64(*min_hashes).alias("band_key")


def _build_lsh_index(templates_df: DataFrame, bands: Column) -> DataFrame:
    """Return the band keys of every template fragment, with the hash of its preceding shingle in `before`."""
    offset = col("offset")
    size = col("fragment_size")
    fragments = templates_df.select(
        "*", explode(sequence(lit(0), F.size("words") - 1 - size)).alias("offset")
    )
    fragments = fragments.filter(offset % col("parts") == col("part"))
    hashes = [
        when(size > i, _shingle_hash(offset + i)) for i in range(_MAX_FRAGMENT_SHINGLES)
    ]
    return fragments.select("*", bands).select(
        _band_key(hashes),
        *(value.alias(f"fragment_{i}") for i, value in enumerate(hashes)),
        when(offset > 0, _shingle_hash(offset - 1)).alias("before"),
        F.size("words").alias("length"),
        "template",
        "offset",
        "slack",
    )


def _find_candidates(
    documents: DataFrame, index: DataFrame, bands: Column
) -> DataFrame:
    """Return distinct candidate passages, aligned to a template wherever a window collides with a fragment.

    Whole-stage codegen fuses these steps into one loop, so the window and band rows share the document's word array.
    """
    starts = sequence(lit(0), greatest(F.size("words") - 2, lit(0)), lit(WINDOW_STRIDE))
    shingle_cols = [f"shingle_{i}" for i in range(WINDOW_SHINGLES)]
    windows = documents.select("*", explode(starts).alias("window"))
    windows = windows.withColumns(
        {name: _shingle_hash(col("window") + i) for i, name in enumerate(shingle_cols)}
    )
    keyed = windows.select("*", bands).select(
        *windows.columns, _band_key([col(name) for name in shingle_cols])
    )
    collisions = keyed.join(broadcast(index), "band_key")

    exploded = collisions.select(
        "*", posexplode(array(*shingle_cols)).alias("place", "shingle")
    )
    position = col("window") + col("place")
    matches_fragment = col("shingle") == col("fragment_0")
    for i in range(1, _MAX_FRAGMENT_SHINGLES):
        matches_fragment &= coalesce(
            _shingle_hash(position + i) == col(f"fragment_{i}"), lit(True)
        )
    # All fragments in a contiguous run align to the same passage, so extract it only for the first one.
    is_run_start = ~_shingle_hash(position - 1).eqNullSafe(col("before"))
    start = position - col("offset")
    end = position - col("offset") + col("length")
    padded_start = greatest(start - col("slack"), lit(0))
    passages = exploded.filter(matches_fragment & is_run_start).select(
        "document",
        "template",
        greatest(start, lit(0)).alias("first_word"),
        least(end, F.size("words")).alias("end_word"),
        F.slice("words", padded_start + 1, end + col("slack") - padded_start).alias(
            "passage"
        ),
    )
    return passages.distinct()


def _verify_candidates(
    candidates: DataFrame, templates_df: DataFrame, min_containment: float
) -> DataFrame:
    """Keep candidates that meet `min_containment`, scoring `fit` as matched minus missing template shingles."""
    joined = candidates.join(
        broadcast(templates_df.select("template", "license", "shingles")), "template"
    )
    overlap = F.size(array_intersect("shingles", _shingles(col("passage"))))
    scored = joined.withColumns(
        {
            "containment": overlap / F.size("shingles"),
            "fit": 2 * overlap - F.size("shingles"),
        }
    )
    return scored.filter(col("containment") >= min_containment).drop(
        "template", "passage", "shingles"
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and license, unless a better match overlaps more than half of its span."""
    match_struct = struct(
        "fit", "containment", -col("first_word"), "first_word", "end_word", "license"
    )
    best_per_license = matches.groupBy("document", "license").agg(
        F.max(match_struct).alias("match")
    )
    by_document = best_per_license.groupBy("document").agg(
        collect_list("match").alias("matches")
    )

    def suppresses(other: Column, match: Column) -> Column:
        overlap = least(other.end_word, match.end_word) - greatest(
            other.first_word, match.first_word
        )
        is_better = (other.fit > match.fit) | (
            (other.fit == match.fit) & (other.containment > match.containment)
        )
        return is_better & (2 * overlap > match.end_word - match.first_word)

    filtered = F.filter(
        "matches",
        lambda match: ~exists("matches", lambda other: suppresses(other, match)),
    )
    projected = transform(
        filtered,
        lambda match: struct(*(match[name].alias(name) for name in _MATCH_FIELDS)),
    )
    return by_document.select("document", sort_array(projected).alias("matches"))
