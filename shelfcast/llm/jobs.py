"""Jobs that run each corpus operator over the full tables in a data directory."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    floor,
    format_string,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
)

from shelfcast.llm import (
    conversations,
    licenses,
    mixing,
    personal_data,
    quantized_search,
    repeated_bytes,
    repeated_windows,
    segmentation,
    simhash,
    spot_signatures,
    toxicity,
    vector_search,
    whitening,
)
from shelfcast.llm.corpus import (
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    is_held_out,
    word_count,
)
from shelfcast.runtime import materialize
from shelfcast.sources.tables import read_table

QUANTIZATION_STEPS = 64
QUERY_STRIDE = 20
WHITENING_STEPS, WHITENING_OFFSET = 1024, 100_000


def sampled_segmentations(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    samples: int = segmentation.SAMPLES,
    alpha: float = segmentation.ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample several distinct segmentations per document, and check that each decodes to the original text."""
    return segmentation.sample_segmentations(
        read_table(spark, data_dir, DOCUMENTS), model_path, samples, alpha, seed
    )


def license_scan(
    spark: SparkSession,
    data_dir: str,
    min_containment: float = licenses.MIN_CONTAINMENT,
) -> DataFrame:
    """List the licenses that each document names or quotes, with location and containment; most lists are empty."""
    return licenses.list_licenses(
        read_table(spark, data_dir, DOCUMENTS), min_containment=min_containment
    )


def substring_dedup(
    spark: SparkSession,
    data_dir: str,
    window_words: int = repeated_windows.WINDOW_WORDS,
) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the deduplicated text."""
    deduplicated = repeated_windows.remove_repeated_windows(
        read_table(spark, data_dir, DOCUMENTS), window_words
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def spot_signature_classes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = spot_signatures.NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicates by spot signatures, and label each document with the smallest id in its cluster."""
    return spot_signatures.near_duplicate_classes(
        read_table(spark, data_dir, DOCUMENTS), threshold
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, iterations: int = personal_data.ITERATIONS
) -> DataFrame:
    """Count each document's e-mail addresses, IP addresses, card and phone numbers, and list all PII spans.

    `spans` holds kind:start:end for every match. `base_sha256` is a digest of that list, excluding the identifiers
    that were discovered from their context.
    """
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, DOCUMENTS), iterations
    )
    seed_kinds = [kind.name for kind in personal_data.SEED_ENTITY_TYPES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in seed_kinds
        ),
        sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_top_k_search(
    spark: SparkSession, data_dir: str, k: int = vector_search.NEIGHBOURS
) -> DataFrame:
    """Find the top-k neighbours of every twentieth embedding by integer inner product, quantizing in steps of 1/64."""
    valid_embeddings = read_table(spark, data_dir, EMBEDDINGS).filter(
        vector_search.is_finite_vector(col("embedding"))
    )
    quantized = transform(
        "embedding", lambda value: floor(value.cast("double") * QUANTIZATION_STEPS)
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("vector"))
    return vector_search.top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, k
    )


def suffix_array_dedup(
    spark: SparkSession,
    data_dir: str,
    min_length: int = repeated_bytes.MIN_LENGTH,
    report_length: int = repeated_bytes.REPORT_LENGTH,
) -> DataFrame:
    """Count the bytes of each document covered by long duplicate substrings, and hash the remaining bytes.

    `n_repeated` counts bytes in repeats of at least `report_length`, whether or not they are long enough to be removed.
    """
    documents = read_table(spark, data_dir, DOCUMENTS)
    deduplicated = repeated_bytes.remove_repeated_bytes(
        documents, min_length, report_length=report_length
    )
    n_repeated = aggregate(
        "repeats", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_repeated.alias("n_repeated"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(read_table(spark, data_dir, DOCUMENTS))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    sample_documents: int = toxicity.SAMPLE_DOCUMENTS,
    sample_bytes: int = toxicity.SAMPLE_BYTES,
) -> DataFrame:
    """Score every document for toxicity. A 20% split is `held_out` from training to measure accuracy."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    train_labels = read_table(spark, data_dir, LABELS).filter(~is_held_out())
    model = toxicity.fit_toxicity(
        documents, train_labels, sample_documents, sample_bytes
    )
    scored = documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(
    spark: SparkSession, data_dir: str, share: float = 1.0, seed: int = 0
) -> DataFrame:
    """Compute how many words to take from each document for a data mix with cyclic source weights 1, 2, 3."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    sizes = materialize(
        documents.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    plan = mixing.plan_mix(
        sizes, col("size"), mixing.cyclic_weights(sizes), share, seed=seed
    )
    return plan.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source"
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = whitening.COMPONENTS,
    save_fit: str | None = None,
    use_fits: Sequence[str] = (),
) -> DataFrame:
    """Quantize embeddings in steps of 1/1024 and project them onto the top principal components, at unit variance.

    `deviation` is n^2 times an embedding's squared distance from the mean. Beyond about three million unit vectors it
    overflows a long and is null, while `exact_deviation` retains the value. `identity_error` is measured on the output.

    `save_fit` is the path to save the fit to. With `use_fits`, the fits saved at those paths are merged and used instead
    of fitting on this input, so that batches share the same axes; `identity_error` then measures this batch's drift.
    """
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    vector = whitening.quantize(col("embedding"), WHITENING_STEPS, WHITENING_OFFSET)
    saved_fits = [whitening.Scatter.load(spark, path) for path in use_fits]
    scatter = (
        reduce(add, saved_fits)
        if saved_fits
        else whitening.Scatter.of(embeddings, vector)
    )
    if save_fit:
        scatter.save(spark, save_fit)
    model = whitening.Whitening.of(scatter, components)
    whitened = materialize(
        whitening.whiten(embeddings, vector, model).select(
            "row.vec_id", "whitened", "deviation"
        )
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        lit(model.explained).cast("array<double>")[col("place")].alias("explained"),
        lit(whitening.identity_error(whitened, len(model.variances))).alias(
            "identity_error"
        ),
        col("deviation").alias("exact_deviation"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = quantized_search.DEFAULT_TOP_K
) -> DataFrame:
    """Find the top-k neighbours of every twentieth embedding by inner product, prefiltering with 8-bit codes."""
    vectors = read_table(spark, data_dir, EMBEDDINGS).withColumnRenamed(
        "embedding", "vector"
    )
    return quantized_search.nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, k
    )


def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's fault counts and the minimum-cost edits that make it well-formed."""
    return conversations.repair_conversations(
        read_table(spark, data_dir, CONVERSATIONS)
    ).report()


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    return conversations.repair_conversations(
        read_table(spark, data_dir, CONVERSATIONS)
    ).turns()
