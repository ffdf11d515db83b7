"""Merge a change log from any source into the product lines table."""

from pyspark.sql import DataFrame

from shelfcast.operators.line_log import merge_lines, validate_line_actions
from shelfcast.operators.logs import filter_applied, filter_rejected
from shelfcast.runtime import run_concurrently, materialize, new_scratch_path
from shelfcast.sources.results import write_table
from shelfcast.sources.schemas import PRODUCT_LINES
from shelfcast.sources.snapshots import Snapshot

LINE_CHANGES = "line_changes"


def merge_line_log(
    actions: DataFrame,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Merge a log with the `LINE_ACTIONS` schema, write the product lines and rejected actions, and return the lines."""
    spark = actions.sparkSession
    out_dir = out_dir or new_scratch_path(spark, "lines")
    lines = Snapshot.read(data_dir, snapshot_dir, PRODUCT_LINES, actions)
    validated = materialize(
        validate_line_actions(lines.rows, lines.pending(LINE_CHANGES))
    )
    merged, _ = run_concurrently(
        spark,
        lambda: lines.write_next(
            merge_lines(lines.rows, filter_applied(validated)), out_dir, LINE_CHANGES
        ),
        lambda: write_table(
            filter_rejected(validated).drop("moment"),
            f"{out_dir}/rejected_line_actions",
        ),
    )
    return merged.withColumnRenamed("id", "line_id")
