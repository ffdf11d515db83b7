"""Replay the inventory log with database semantics, validating each action against the state as of its seq.

A delete releases its product's id and SKU, so a create's outcome can depend on any number of earlier creates.
Its lifetime does not: it would hold both keys until the next delete of that id. Each create is therefore modeled as a
span of the log, and is accepted unless it starts within the span of an accepted create with the same id or SKU.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    struct,
    try_subtract,
    when,
)

from shelfcast.functions.rules import first_failure, null_to_false
from shelfcast.operators import inventory_log
from shelfcast.operators.inventory_log import ACCEPTED, DELETE_LINE, is_accepted
from shelfcast.operators.ledger import ADJUST, ORDER, is_alive
from shelfcast.operators.logs import (
    CREATE,
    DELETE,
    STORED,
    UPDATE,
    select_distinct_entries,
    has_op,
    build_replay_timeline,
)
from shelfcast.operators.skew import join_dimension
from shelfcast.operators.timeline import Timeline, window_max, window_last
from shelfcast.runtime import run_concurrently, materialize

# Sequential fallback: the pass it starts at, and how many of the earliest pending creates it resolves in one task.
SEQUENTIAL_FROM_PASS = 2
SEQUENTIAL_CREATES = 200_000

_END_OF_LOG = (1 << 63) - 1
_SPAN_COLUMNS = ("seq", "product_id", "sku", "last_seq")
_UNIQUE_KEY_COLUMNS = {"id": "product_id", "sku": "sku"}
_REJECTION_COLUMNS = ("seq", "ts", "op", "product_id", "line_id", "reason")


@dataclass(frozen=True)
class Cycle:
    """The result of replaying an inventory log. The validated DataFrames are materialized for cheap reuse.

    `creates` and `orders` contain every request with its `outcome`. `changes` (updates, adjustments and deletes)
    and `line_deletes` include a rejection `reason`, which is null for accepted actions.
    """

    actions: DataFrame
    creates: DataFrame
    orders: DataFrame
    changes: DataFrame
    line_deletes: DataFrame

    @classmethod
    def of(cls, actions: DataFrame, products: DataFrame, lines: DataFrame) -> "Cycle":
        line_deletes = materialize(_validate_line_deletes(actions, lines))
        creates = materialize(_validate_creates(actions, products, lines, line_deletes))
        product_versions = _union_by_name(
            products, inventory_log.to_products(creates, "seq")
        ).select("id", "price", "seq")
        orders, changes = run_concurrently(
            actions.sparkSession,
            lambda: materialize(inventory_log.price_orders(actions, product_versions)),
            lambda: materialize(_validate_changes(actions, product_versions)),
        )
        return cls(actions, creates, orders, changes, line_deletes)

    @property
    def deletes(self) -> DataFrame:
        """The latest accepted delete (`deleted_seq`) for each `product_id`."""
        accepted_deletes = self.changes.filter(has_op(DELETE) & col("reason").isNull())
        return accepted_deletes.groupBy("product_id").agg(
            F.max("seq").alias("deleted_seq")
        )

    def final_products(self, products: DataFrame) -> DataFrame:
        """Return the final product table, ignoring rejected orders and actions before a product was last created."""
        retained_products = products.join(
            self.deletes.select(col("product_id").alias("id")), "id", "left_anti"
        )
        accepted_orders = self.orders.filter(is_accepted()).select(
            "seq", "ts", "product_id", "quantity"
        )
        effective_actions = _union_by_name(
            self.actions.filter(~has_op(ORDER, DELETE)),
            accepted_orders.withColumn("op", lit(ORDER)),
        )
        return inventory_log.merge_products(
            retained_products,
            effective_actions,
            self.creates.filter(col("last_seq") == _END_OF_LOG),
        )

    def final_orders(self, orders: DataFrame) -> DataFrame:
        """Union stored and accepted orders, setting `product_id` to null where the product was later deleted."""
        all_orders = _union_by_name(orders, inventory_log.to_orders(self.orders, "seq"))
        is_orphaned = col("deleted_seq").isNotNull() & ~null_to_false(
            col("seq") > col("deleted_seq")
        )
        return (
            join_dimension(all_orders, self.deletes, ["product_id"], spread_by=["id"])
            .withColumn("product_id", when(~is_orphaned, col("product_id")))
            .select(*orders.columns)
        )

    def refused_actions(self) -> DataFrame:
        """Return one row per rejected action, with its `reason`."""
        is_known_op = null_to_false(
            has_op(CREATE, UPDATE, ORDER, ADJUST, DELETE, DELETE_LINE)
        )
        validated = _union_by_name(
            _union_by_name(self.creates, self.orders)
            .filter(~is_accepted())
            .withColumnRenamed("outcome", "reason"),
            self.changes,
            self.line_deletes,
            select_distinct_entries(
                self.actions, ~is_known_op, "ts", "product_id", "line_id"
            ).withColumn("reason", lit("unknown_op")),
        )
        return validated.dropna(subset="reason").select(*_REJECTION_COLUMNS)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _validate_line_deletes(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """Accept the first delete of each stored line and reject all other line deletes as `unknown_line`."""
    requests = select_distinct_entries(actions, has_op(DELETE_LINE), "ts", "line_id")
    first_deletes = requests.groupBy("line_id").agg(F.min("seq").alias("first_seq"))
    valid_deletes = first_deletes.join(
        lines.select(col("id").alias("line_id")), "line_id", "left_semi"
    )
    reason = first_failure({"unknown_line": col("seq") == col("first_seq")})
    return requests.join(
        valid_deletes.drop("line_id"), col("seq") == col("first_seq"), "left"
    ).select(*requests.columns, reason.alias("reason"))


def _validate_changes(actions: DataFrame, product_versions: DataFrame) -> DataFrame:
    requests = select_distinct_entries(
        actions, has_op(UPDATE, ADJUST, DELETE), "ts", "product_id", "quantity"
    )
    has_product_id = col("product_id").isNotNull()
    version_starts = product_versions.select(col("id").alias("product_id"), "seq")
    events = (
        build_replay_timeline(
            version_starts, requests.filter(has_product_id), "product_id"
        )
        .fold(alive=is_alive())
        .rows
    )
    rules = {
        "no_product": has_product_id,
        "bad_quantity": ~has_op(ADJUST) | col("quantity").isNotNull(),
        "unknown_product": col("alive"),
    }
    changes = _union_by_name(
        events.filter(~has_op(STORED)), requests.filter(~has_product_id)
    )
    return changes.select(
        "seq", "ts", "op", "product_id", first_failure(rules).alias("reason")
    )


def _validate_creates(
    actions: DataFrame, products: DataFrame, lines: DataFrame, line_deletes: DataFrame
) -> DataFrame:
    """Normalize and validate creates, adding `outcome` and, for those checked for key conflicts, `last_seq`."""
    deletes = select_distinct_entries(
        actions, has_op(DELETE) & col("product_id").isNotNull(), "product_id"
    )
    line_ends = line_deletes.filter(col("reason").isNull()).select(
        "line_id", (col("seq") - 1).alias("line_last_seq")
    )
    line_spans = lines.select(col("id").alias("line_id")).join(
        line_ends, "line_id", "left"
    )
    line_spans = line_spans.withColumn(
        "line_last_seq", coalesce("line_last_seq", lit(_END_OF_LOG))
    )
    rules = {
        "invalid": inventory_log.is_valid_product(),
        "unknown_line": col("seq") <= col("line_last_seq"),
    }
    creates = join_dimension(
        inventory_log.normalize_product_creates(actions),
        line_spans,
        ["line_id"],
        spread_by=["seq"],
    )
    creates = materialize(
        creates.withColumn("problem", first_failure(rules)).drop("line_last_seq")
    )

    events = _union_by_name(
        creates.filter(col("problem").isNull()).select(
            "seq", "op", "product_id", "sku"
        ),
        deletes,
    )
    reversed_timeline = Timeline.of(
        events.withColumn("reversed_seq", bitwise_not("seq")),
        ["product_id"],
        "reversed_seq",
    )
    spans = reversed_timeline.fold(
        deleted_seq=window_last(when(has_op(DELETE), col("seq")))
    ).rows.filter(has_op(CREATE))
    first_deletes = deletes.groupBy("product_id").agg(F.min("seq").alias("deleted_seq"))
    stored = products.select(col("id").alias("product_id"), "sku").join(
        first_deletes, "product_id", "left"
    )
    last_seq = coalesce(
        try_subtract("deleted_seq", lit(1)), "deleted_seq", lit(_END_OF_LOG)
    )
    resolved = _resolve_key_conflicts(
        materialize(spans.withColumn("last_seq", last_seq).select(*_SPAN_COLUMNS)),
        stored.withColumns(
            {"seq": lit(None).cast("long"), "last_seq": last_seq}
        ).select(*_SPAN_COLUMNS),
    )
    validated = creates.join(
        resolved.select("seq", "last_seq", "outcome"), "seq", "left"
    )
    return validated.withColumn("outcome", coalesce("problem", "outcome")).drop(
        "problem"
    )


def _resolve_key_conflicts(
    pending_spans: DataFrame, accepted_spans: DataFrame
) -> DataFrame:
    """Assign an `outcome` to every pending span. `accepted_spans` initially holds the spans of stored products.

    Each pass resolves in parallel all creates that do not depend on a pending one, which is nearly all of them.
    A long dependency chain would need one pass per create, so later passes also resolve a bounded number of the
    earliest pending creates sequentially.
    """
    resolved_dfs = []
    for pass_number in count(1):
        checked = _check_earlier_conflicts(pending_spans, accepted_spans)
        if pass_number >= SEQUENTIAL_FROM_PASS:
            checked = materialize(checked)
            sequential_outcomes = _resolve_sequentially(
                checked.orderBy("seq").limit(SEQUENTIAL_CREATES)
            )
            checked = checked.join(sequential_outcomes, "seq", "left").withColumn(
                "outcome", coalesce("outcome", "next_outcome")
            )
        checked = materialize(checked.select(*_SPAN_COLUMNS, "outcome"))
        resolved_dfs.append(checked.dropna(subset="outcome"))
        pending_spans = checked.filter(col("outcome").isNull()).select(*_SPAN_COLUMNS)
        if pending_spans.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)
        accepted_spans = accepted_spans.unionByName(
            checked.filter(is_accepted()).select(*_SPAN_COLUMNS)
        )


def _check_earlier_conflicts(
    pending_spans: DataFrame, accepted_spans: DataFrame
) -> DataFrame:
    """Flag pending spans that start while their id or SKU is in use, and add `outcome` (null if still unresolved)."""
    pending_keys = _explode_unique_keys(pending_spans)
    held_keys = _explode_unique_keys(accepted_spans).join(
        pending_keys.select("claim").distinct(), "claim", "left_semi"
    )
    # Collapse stored products with the same SKU into a single initial row for that SKU's timeline.
    held_keys = held_keys.groupBy("claim", "seq").agg(
        F.max("last_seq").alias("held_through")
    )
    timeline = Timeline.of(_union_by_name(pending_keys, held_keys), ["claim"], "seq")
    claims = timeline.fold(
        held=window_max("held_through"), contested=window_max("last_seq")
    ).rows.dropna(subset="last_seq")

    def has_conflict(key_type: str, end_column: str) -> Column:
        return bool_or(
            (col("claim.kind") == key_type)
            & null_to_false(col(end_column) >= col("seq"))
        ).alias(f"{key_type}_{end_column}")

    flags = (
        has_conflict(key_type, end_column)
        for key_type in ("id", "sku")
        for end_column in ("held", "contested")
    )
    outcome = (
        when(col("id_held"), "duplicate_id")
        .when(~col("id_contested") & col("sku_held"), "duplicate_sku")
        .when(~col("id_contested") & ~col("sku_contested"), ACCEPTED)
    )
    return claims.groupBy(*_SPAN_COLUMNS).agg(*flags).withColumn("outcome", outcome)


def _explode_unique_keys(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per non-null unique key (id and SKU)."""
    claims = (
        struct(lit(key_type).alias("kind"), col(name).alias("name"))
        for key_type, name in _UNIQUE_KEY_COLUMNS.items()
    )
    return spans.withColumn("claim", explode(array(*claims))).filter(
        col("claim.name").isNotNull()
    )


def _resolve_sequentially(earliest_spans: DataFrame) -> DataFrame:
    """Return `next_outcome` per `seq`. The input must be the earliest pending spans, sorted in a single partition."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_seq_by_id, last_seq_by_sku = {}, {}
        for batch in batches:
            outcomes = []
            for span in batch.to_pylist():
                seq = span["seq"]
                product_id = span["product_id"]
                sku = span["sku"]
                if span["id_held"] or last_seq_by_id.get(product_id, seq - 1) >= seq:
                    outcomes.append("duplicate_id")
                elif span["sku_held"] or (
                    sku is not None and last_seq_by_sku.get(sku, seq - 1) >= seq
                ):
                    outcomes.append("duplicate_sku")
                else:
                    outcomes.append(ACCEPTED)
                    last_seq_by_id[product_id] = last_seq_by_sku[sku] = span["last_seq"]
            yield pa.record_batch(
                {"seq": batch["seq"], "next_outcome": pa.array(outcomes, pa.string())}
            )

    return earliest_spans.mapInArrow(
        resolve_partition, "seq bigint, next_outcome string"
    )
