"""Shared change log helpers. `seq` defines the event order, and delivery is at-least-once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from shelfcast.functions.rules import null_to_false
from shelfcast.operators.timeline import Timeline, window_last

CREATE = "create"
UPDATE = "update"
DELETE = "delete"
# Synthetic op for the snapshot row at the start of an entity's timeline.
STORED = "stored"


def has_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def select_distinct_entries(
    log: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Select distinct `seq`, `op` and `columns` from matching rows. Duplicates are combined before the shuffle."""
    return log.filter(condition).select("seq", "op", *columns).distinct()


def build_replay_timeline(
    snapshot: DataFrame, log_entries: DataFrame, key: str, order: str = "seq"
) -> Timeline:
    """Build an ordered timeline of each entity's log entries, preceded by its `STORED` snapshot row, if any.

    Snapshot rows are added with a union to avoid a join on a potentially skewed key.
    """
    events = log_entries.unionByName(
        snapshot.withColumn("op", lit(STORED)), allowMissingColumns=True
    )
    return Timeline.of(events, [key], order)


def validate_existence(
    snapshot: DataFrame,
    log_entries: DataFrame,
    key: str,
    missing_reason: str,
    order: str = "seq",
) -> DataFrame:
    """Reject creates of existing entities and changes to missing ones, preserving any earlier `rejection`.

    No replay loop is needed. Whether or not it is applied, an entity exists after a well-formed create and does
    not after a delete, so the latest create or delete determines existence.
    """
    is_well_formed = col("rejection").isNull()
    exists = null_to_false(col("was_present"))
    rejection = when(has_op(CREATE) & exists, "already_exists").when(
        ~has_op(CREATE) & ~exists, missing_reason
    )
    # Pass rejected entries through as no-ops; splitting them out would require a second scan of the log.
    return (
        build_replay_timeline(
            snapshot.select(col("id").alias(key)), log_entries, key, order
        )
        .fold(
            was_present=window_last(
                when(is_well_formed & ~has_op(UPDATE), ~has_op(DELETE))
            )
        )
        .rows.filter(~is_well_formed | ~has_op(STORED))
        .withColumn("rejection", coalesce("rejection", rejection))
        .drop("was_present")
    )


def carried(df: DataFrame, name: str) -> Column:
    """Return a column added by an earlier merge, or null if `df` lacks it, as a raw export does."""
    return col(name) if name in df.columns else lit(None)


def filter_applied(validated_entries: DataFrame) -> DataFrame:
    """Return the entries that passed validation, without the `rejection` column."""
    return validated_entries.filter(col("rejection").isNull()).drop("rejection")


def filter_rejected(validated_entries: DataFrame) -> DataFrame:
    return validated_entries.filter(col("rejection").isNotNull())
