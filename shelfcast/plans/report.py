"""Build the final report by combining the job outputs in one directory into a single table."""

import logging
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from shelfcast.plans.comparison import (
    best_trial_leaderboard,
    compare_models,
    fold_means,
    fold_summary,
)
from shelfcast.plans.exploration import explore_invoice_lines
from shelfcast.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    records_to_dataframe,
)
from shelfcast.sources import files
from shelfcast.sources.results import read_report, write_report
from shelfcast.sources.schemas import FOLD_SCORES, INVOICE_LINES

# Maps each section, in report order, to its source (a CSV report or JSON record) and its key columns.
# Invoice line sections come first, then models trained by this pipeline, then models with externally logged scores.
SECTIONS = {
    "cleaning": ("cleaning_audit", ["measure"]),
    "outliers": ("outlier_profile", ["variable"]),
    "line_statistics": ("statistics", ["variable"]),
    "trained_models": ("model_comparison", ["model"]),
    "trained_winner": ("best_model.json", []),
    "trained_folds": ("fold_scores/csv", ["model", "fold"]),
    "tuning_trials": ("trials/csv", ["model", "trial_id"]),
    "tuning_best_settings": ("best_settings.json", []),
    "trained_summary": ("fold_scores/summary", ["model", "metric"]),
    "trained_pairs": ("significance/wilcoxon", ["model_a", "model_b"]),
    "trained_verdict": ("significance/verdict", []),
    "logged_models": ("leaderboard", ["model"]),
    "logged_folds": ("fold_means", ["model", "fold"]),
    "logged_trials": ("run_means", ["model", "run_no"]),
    "fold_summary": ("fold_summary", ["model", "metric"]),
    "ranking": ("ranking", ["model"]),
    "friedman": ("friedman", []),
    "mean_ranks": ("mean_ranks", ["model"]),
    "nemenyi": ("nemenyi", ["model_a", "model_b"]),
    "wilcoxon": ("wilcoxon", ["model_a", "model_b"]),
    "verdict": ("verdict", []),
}
REFRESH_JOBS_BY_TABLE = {
    INVOICE_LINES: (explore_invoice_lines,),
    FOLD_SCORES: (compare_models, fold_means, fold_summary, best_trial_leaderboard),
}
_CELL_SCHEMA = "item string, field string, value string"

log = logging.getLogger(__name__)


def assemble_final_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, refresh: bool = True
) -> DataFrame:
    """Combine the statistics, model comparisons, fold scores, trials and test results in `out_dir` into one report.

    The report has one row per section, item and field. A missing or corrupt section gets one row marked unavailable.
    If `refresh` is set, sections that need no training are first recomputed from the tables present in `data_dir`.
    """
    out_dir = out_dir or new_scratch_path(spark, "report")
    if refresh:
        existing_tables = [
            table
            for table in REFRESH_JOBS_BY_TABLE
            if files.exists(spark, table.path(data_dir))
        ]
        jobs = [
            job for table in existing_tables for job in REFRESH_JOBS_BY_TABLE[table]
        ]
        run_concurrently(
            spark, *(partial(job, spark, data_dir, out_dir) for job in jobs)
        )
    sections = run_concurrently(
        spark,
        *(
            partial(
                _build_section, spark, section_no, name, f"{out_dir}/{report}", keys
            )
            for section_no, (name, (report, keys)) in enumerate(
                SECTIONS.items(), start=1
            )
        ),
    )
    combined = reduce(DataFrame.unionByName, sections).withColumn(
        "number", col("value").try_cast("double")
    )
    return write_report(
        combined.orderBy("section_no", "item", "field"), f"{out_dir}/final_report"
    )


def _build_section(
    spark: SparkSession, section_no: int, name: str, path: str, keys: Sequence[str]
) -> DataFrame:
    cells = _read_report_cells(spark, path, keys)
    section_metadata = {
        "section_no": section_no,
        "section": name,
        "available": cells is not None,
    }
    if cells is None:
        log.info("The report has no %s section.", name)
        cells = records_to_dataframe(spark, [{}], _CELL_SCHEMA)
    return cells.select(
        *(lit(value).alias(column) for column, value in section_metadata.items()), "*"
    )


def _read_report_cells(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> DataFrame | None:
    """Read a saved report in long format, or return None if it is missing or corrupt.

    The report is read eagerly so that read errors surface here.
    """
    try:
        if path.endswith(".json") and files.exists(spark, path):
            return records_to_dataframe(
                spark, list(_flatten_record(files.read_json(spark, path))), _CELL_SCHEMA
            )
        report = read_report(spark, path)
        if report is None:
            return None
        items = report.withColumn("item", concat_ws(" / ", *keys)).drop(*keys)
        return materialize(items.unpivot("item", None, "field", "value"))
    except (PySparkException, Py4JJavaError, ValueError):
        log.warning("Cannot read %s", path, exc_info=True)
        return None


def _flatten_record(
    record: Any, key_path: Sequence[str] = ()
) -> Iterator[dict[str, str | None]]:
    """Yield one row per leaf of a nested record, with the leaf's key as `field` and its parent keys as `item`."""
    if isinstance(record, dict):
        for key, child in record.items():
            yield from _flatten_record(child, [*key_path, key])
    else:
        value = None if record is None else str(record)
        yield {
            "item": " / ".join(key_path[:-1]),
            "field": "".join(key_path[-1:]),
            "value": value,
        }
