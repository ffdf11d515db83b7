"""Corpus table schemas and document expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from shelfcast.runtime import materialize
from shelfcast.sources.schemas import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_count(text: Column) -> Column:
    """Count the tokens delimited by ASCII whitespace; 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("long")


def normalized_words(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring differences in case, punctuation and whitespace."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)


def is_held_out() -> Column:
    """Flag the deterministic 20% of documents whose labels are excluded from all model training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), func)[0]


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`. Null ids sort last."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    # Match the type read back from Parquet. A join that has to cast the key loses its partitioning.
    return key.cast("struct<unnamed: boolean, doc_id: bigint, digest: bigint>").alias(
        "document"
    )


def join_annotations(
    documents: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `annotations`, which have one row per `document_key`.

    Document columns are nested in the `row` struct to avoid name collisions. The annotations are materialized first,
    so Spark broadcasts them only if they are actually small, and can split partitions skewed by duplicate rows.
    """
    keyed_documents = documents.select(document_key(), struct("*").alias("row"))
    return keyed_documents.join(materialize(annotations), "document", how)
