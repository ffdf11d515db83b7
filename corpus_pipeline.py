"""Build a tokenized training mix from raw documents: filter, deduplicate, redact, mix and encode."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import mixing, personal_data, segmentation, simhash, toxicity
from shelfcast.llm.corpus import DOCUMENTS, LABELS, is_held_out
from shelfcast.runtime import materialize
from shelfcast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`. Null text is treated as empty."""
    labels = read_table(spark, sf_dir, LABELS).filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Null and empty texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return personal_data.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including the null source, to cyclic weights of 1, 2, 3. Drop documents with no words."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token IDs, keeping its language and source and dropping other columns.

    Null text yields no IDs. Each copy of an upsampled document is a separate epoch and is segmented independently.
    """
    return segmentation.encode_epochs(docs, keep=("lang", "source"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage.

    Every stage except the last preserves its input columns, including extra ones, and passes empty input through.
    Texts are loaded in full, so task memory scales with the longest text; see each operator for its requirements.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
