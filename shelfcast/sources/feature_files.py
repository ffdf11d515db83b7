"""Save and load a feature set: one partition per split, the label dictionaries and the scaling parameters."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.encoding import DICTIONARY_SCHEMA, ScalingParams
from shelfcast.operators.features import (
    FEATURE_COLUMNS,
    FEATURES,
    FeatureSet,
    FeatureState,
)
from shelfcast.operators.quality import require_feature_schema
from shelfcast.operators.splits import SPLITS, in_split
from shelfcast.runtime import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.results import write_reports, write_table
from shelfcast.sources.tables import require_columns


def save_state(state: FeatureState, folder: str) -> None:
    """Write the label dictionaries as Parquet and the scaling parameters as JSON."""
    write_table(state.dictionaries, f"{folder}/dictionaries")
    scaling = {name: asdict(params) for name, params in state.scaling.items()}
    files.write_json(state.dictionaries.sparkSession, f"{folder}/scaling.json", scaling)


def load_state(spark: SparkSession, folder: str) -> FeatureState:
    """Load the dictionaries and scaling parameters written by `save_state`. Raises if either is missing."""
    files.require_paths(
        spark, "fitted state", f"{folder}/dictionaries", f"{folder}/scaling.json"
    )
    scaling = {
        name: ScalingParams(**params)
        for name, params in files.read_json(spark, f"{folder}/scaling.json").items()
    }
    return FeatureState(
        spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{folder}/dictionaries"), scaling
    )


def save_features(features: FeatureSet, folder: str) -> DataFrame:
    """Write the fitted state and the feature rows, and return the saved rows.

    Rows are partitioned by split so that training reads only the splits it needs.
    """
    saved_df, _ = run_concurrently(
        features.rows.sparkSession,
        partial(write_table, features.rows, f"{folder}/splits", partition_by="split"),
        partial(save_state, features.state, folder),
    )
    return saved_df


def load_features(spark: SparkSession, folder: str) -> FeatureSet:
    """Load a saved feature set. Raises if a split is missing or the column names or order are not as expected."""
    files.require_paths(
        spark, "feature split", *(f"{folder}/splits/split={split}" for split in SPLITS)
    )
    df = spark.read.parquet(f"{folder}/splits")
    require_columns(df.columns, FEATURE_COLUMNS, f"{folder}/splits")
    require_feature_schema(df, FEATURES)
    return FeatureSet(df.select(*FEATURE_COLUMNS), load_state(spark, folder))


def export_splits(df: DataFrame, folder: str) -> None:
    """Write each split as CSV, for tools outside Spark."""
    write_reports(
        df.sparkSession, folder, {split: df.filter(in_split(split)) for split in SPLITS}
    )
