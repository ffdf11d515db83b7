"""Table snapshots that track how much of a change log has been merged into them.

A job that merges a log writes its result under the input table's name, so its output folder can be the
`snapshot_dir` of the next run. A high-water mark (the highest merged `seq`) for each change type is stored next to
the table, and the next run skips everything up to it, so the same log is never applied twice.

Changes are not commutative, so an earlier one cannot be applied once later ones are merged. To avoid producing
incorrect stock, a job fails on a late-arriving action, and on a snapshot that another job has advanced further.
Rerun it from the older snapshot, or use the streaming jobs, which handle out-of-order data.

A small snapshot is self-contained. A large one is stored in `Buckets`, and a merge reads and writes only the buckets
its log affects. It then depends on earlier snapshot folders for the other buckets and the `seq` values seen so far.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.operators.skew import estimated_bytes
from shelfcast.runtime import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.buckets import (
    Buckets,
    get_bucket_bytes,
    invalidate_buckets,
    write_buckets,
)
from shelfcast.sources.results import write_table
from shelfcast.sources.schemas import Table
from shelfcast.sources.tables import read_export


class LateActionError(ValueError):
    """The log contains an action below the snapshot's high-water mark that was never merged."""


class OutOfStepError(ValueError):
    """The snapshot contains only some of the change types from a range of the log."""


@dataclass(frozen=True)
class _Journal:
    """An append-only table shared across snapshots, stored as Parquet `folders`. All but the last are full."""

    spark: SparkSession
    folders: Sequence[str] = ()

    @classmethod
    def at(
        cls, spark: SparkSession, base_dir: str, folders: Sequence[str]
    ) -> "_Journal":
        return cls(
            spark, [files.resolve_path(spark, base_dir, folder) for folder in folders]
        )

    def read(self) -> DataFrame | None:
        return self.spark.read.parquet(*self.folders) if self.folders else None

    def extend(self, df: DataFrame | None, base_dir: str, prefix: str) -> list[str]:
        """Append `df` as a new folder in `base_dir` and return all folders. An undersized last one is merged in."""
        folders = list(self.folders)
        name = f"{prefix}-{uuid.uuid4().hex}"
        if folders and estimated_bytes(
            last_df := self.spark.read.parquet(folders[-1])
        ) < get_bucket_bytes(self.spark):
            df = last_df if df is None else last_df.unionByName(df)
            folders.pop()
        if df is None:
            return folders
        df.write.parquet(f"{base_dir}/{name}")
        return [*folders, name]


@dataclass(frozen=True)
class Snapshot:
    """A table's `rows` and the change `log` to merge. `only` may restrict the rows to a subset of its `buckets`."""

    table: Table
    folder: str
    rows: DataFrame
    log: DataFrame
    seen: _Journal
    noted: _Journal
    applied_through: dict[str, int] = field(default_factory=dict)
    made_from: str | None = None
    buckets: Buckets | None = None
    only: frozenset[int] | None = None

    @classmethod
    def read(
        cls, data_dir: str, snapshot_dir: str | None, table: Table, log: DataFrame
    ) -> "Snapshot":
        """Read the table from `snapshot_dir`, falling back to `data_dir`. A raw export has no changes applied."""
        spark = log.sparkSession
        files.require_paths(spark, "folder", snapshot_dir or data_dir)
        snapshot_paths = (
            (table.path(snapshot_dir), _progress_folder(snapshot_dir, table))
            if snapshot_dir
            else ()
        )
        folder = (
            snapshot_dir
            if any(files.exists(spark, path) for path in snapshot_paths)
            else data_dir
        )
        progress_dir = _progress_folder(folder, table)
        if not files.exists(spark, progress_dir):
            return cls(
                table,
                folder,
                read_export(spark, folder, table),
                log,
                _Journal(spark),
                _Journal(spark),
            )
        metadata = files.read_json(spark, f"{progress_dir}/record.json")
        if not metadata:
            raise ValueError(f"The job that wrote {table.path(folder)} did not finish.")
        seen, notes = (
            _Journal.at(spark, progress_dir, metadata[name])
            for name in ("seen", "notes")
        )
        if metadata["applied_through"]:
            last_seq = max(metadata["applied_through"].values())
            overlap_df = log.select("seq").filter(col("seq") <= last_seq)
            min_seq = overlap_df.agg(F.min("seq")).first()[0]
            if min_seq is not None and (
                late := overlap_df.subtract(
                    seen.read().filter(col("seq") >= min_seq)
                ).first()
            ):
                raise LateActionError(
                    f"Action {late.seq} is not in {table.path(folder)}, which reaches to {last_seq}."
                )
        buckets = Buckets.find(spark, folder, table)
        df = buckets.read(spark) if buckets else spark.read.parquet(table.path(folder))
        return cls(
            table,
            folder,
            df,
            log,
            seen,
            notes,
            metadata["applied_through"],
            metadata["made_from"],
            buckets,
        )

    @cached_property
    def notes(self) -> DataFrame | None:
        """Auxiliary state that jobs have persisted alongside the table through `write_next`."""
        return self.noted.read()

    def near(
        self, ids_df: DataFrame, extra_columns: Sequence[str] | None = None
    ) -> "Snapshot":
        """Prune to the buckets containing the IDs in the single-column `ids_df`. `write_next` rewrites only those.

        A job that sets columns outside the table's schema lists them in `extra_columns`. Pruning is skipped when a
        full rewrite is needed: the columns change, the table has outgrown its buckets, or it is not bucketed.
        """
        columns = (
            self.rows.columns
            if extra_columns is None
            else [*self.table.schema.names, *extra_columns]
        )
        if (
            not self.buckets
            or set(columns) != set(self.rows.columns)
            or self._bucket_count != self.buckets.count
        ):
            return self
        bucket_ids = self.buckets.holding(ids_df)
        return replace(
            self,
            rows=self.buckets.read(ids_df.sparkSession, bucket_ids),
            only=bucket_ids,
        )

    def lacks(self, change_type: str) -> Column:
        """Return a predicate matching each `seq` not yet merged for `change_type`."""
        return (
            col("seq") > self.applied_through[change_type]
            if change_type in self.applied_through
            else lit(True)
        )

    def pending(self, change_type: str) -> DataFrame:
        """Return the log rows not yet applied for `change_type`. Raise if any have been removed from the log."""
        if self.applied_through.get(change_type) != self._last_seq:
            if (
                missing := self.seen.read()
                .filter(self.lacks(change_type))
                .subtract(self.log.select("seq"))
                .first()
            ):
                raise OutOfStepError(
                    f"The log no longer has action {missing.seq}, which {self.folder} has not merged."
                )
        return self.log.filter(self.lacks(change_type))

    def write_next(
        self,
        df: DataFrame,
        out_dir: str,
        *change_types: str,
        notes: DataFrame | None = None,
    ) -> DataFrame:
        """Write the next snapshot, replacing this one's rows with `df`, and return a scan of the full table.

        The high-water marks for `change_types` advance to the end of the log, and `notes` are appended.
        """
        spark = df.sparkSession
        progress_dir = _progress_folder(out_dir, self.table)
        if files.resolve_path(spark, out_dir) == files.resolve_path(spark, self.folder):
            raise ValueError(
                f"The next {self.table.name} snapshot needs a folder other than {self.folder}."
            )
        new_df = self.log.select("seq").filter(
            lit(True) if self._last_seq is None else col("seq") > self._last_seq
        )
        observation = Observation()
        new_df = new_df.observe(
            observation, coalesce(F.max("seq"), lit(self._last_seq)).alias("seq")
        )
        files.write_json(spark, f"{progress_dir}/record.json", None)
        written_df, seen_dirs, note_dirs = run_concurrently(
            spark,
            lambda: self._write_rows(df, out_dir),
            lambda: self.seen.extend(new_df, progress_dir, "seen"),
            lambda: self.noted.extend(notes, progress_dir, "notes"),
        )
        max_seq = observation.get["seq"]
        applied_through = self.applied_through | (
            {} if max_seq is None else dict.fromkeys(change_types, max_seq)
        )
        metadata = {
            "applied_through": applied_through,
            "made_from": self.folder,
            "seen": seen_dirs,
            "notes": note_dirs,
        }
        files.write_json(spark, f"{progress_dir}/record.json", metadata)
        return written_df

    @property
    def _last_seq(self) -> int | None:
        return max(self.applied_through.values(), default=None)

    @property
    def _bucket_count(self) -> int:
        """The bucket count to write. It grows only once buckets exceed twice the target size, to limit rebucketing."""
        current_count = self.buckets.count if self.buckets else 1
        target_count = math.ceil(
            estimated_bytes(self.rows) / get_bucket_bytes(self.rows.sparkSession)
        )
        return (
            target_count
            if self.only is None and target_count > 2 * current_count
            else current_count
        )

    def _write_rows(self, df: DataFrame, out_dir: str) -> DataFrame:
        if self.only is not None:
            unchanged_buckets = {
                folder: sorted(set(ids) - self.only)
                for folder, ids in self.buckets.folders.items()
            }
            return write_buckets(
                df, out_dir, self.table, self.buckets.count, unchanged_buckets
            )
        if self._bucket_count > 1:
            return write_buckets(df, out_dir, self.table, self._bucket_count)
        invalidate_buckets(df.sparkSession, out_dir, self.table)
        return write_table(df, self.table.path(out_dir))


def require_in_sync(change_types: tuple[str, ...], *snapshots: Snapshot) -> None:
    """Raise if any of `change_types` lags behind the highest high-water mark in the snapshots."""
    offsets = {
        change_type: seq
        for snapshot in snapshots
        for change_type, seq in snapshot.applied_through.items()
    }
    leading_type = max(offsets, key=offsets.get, default=None)
    lagging = [
        change_type
        for change_type in change_types
        if offsets.get(change_type) != offsets.get(leading_type)
    ]
    if lagging:
        leader = next(
            snapshot
            for snapshot in snapshots
            if leading_type in snapshot.applied_through
        )
        raise OutOfStepError(
            f"{leader.table.path(leader.folder)} has the log's {leading_type} up to {offsets[leading_type]} without the "
            f"{' and '.join(lagging)} between them. Start from {leader.made_from}, or from an earlier snapshot."
        )


def _progress_folder(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.progress"
