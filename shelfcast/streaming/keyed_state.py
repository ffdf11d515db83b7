"""Per-key state that stays exact with out-of-order data and avoids task skew from hot keys.

Aggregation runs in two stages. A built-in aggregation first splits each key into *parts*, such as log ranges or
days, to distribute the work across all tasks. Only the small partial aggregates are then merged into the key's state.
Spark does not allow a stateful operator after an update-mode aggregation, so the stages are separate queries
connected by a staging folder. Both access only the state that their micro-batch affects.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfcast.sources import files
from shelfcast.streaming.feeds import stream_append_only_folder, stream_static_rows
from shelfcast.streaming.runner import StreamStep

# Each log part spans 2^16 sequence numbers, and about KEYS_PER_POOL keys of a static table share a pool (hash
# bucket). Changing either breaks checkpoint compatibility.
SEQ_RANGE_BITS = 16
KEYS_PER_POOL, _FEWEST_POOLS = 8, 256

_INITIAL_STATE_PART = -(1 << 63)
_STAGING_SCHEMA = "key string, part bigint, version bigint, value string"
_OUTPUT_SCHEMA = "key string, parts string"
_STATE_SCHEMA = "keys array<string>, parts array<bigint>, versions array<bigint>, values array<string>"

BatchHandler = Callable[[DataFrame, int], object]


def collect_parts_by_key(
    updates_df: DataFrame,
    folder: str,
    on_batch: BatchHandler,
    reach: int | None = None,
    fixed_keys: int | None = None,
) -> list[StreamStep]:
    """Build the steps that collect each key's partial aggregates from an update-mode streaming aggregation.

    `updates_df` has a string `key`, a `part` number, a struct `value` and a `version` that increases whenever the value
    changes. `on_batch` receives each changed `key` with its sorted `parts`, each holding its `part`, current `value`,
    an `is_new` flag and, if that is set, the `old` value it replaces. With `reach`, at most that many parts on either
    side of the changed range are included. Duplicate and stale versions are ignored.

    Each Python call costs milliseconds. If the approximate key count is known, pass it as `fixed_keys` so that
    several keys share one call and one state entry. It must not change across restarts.
    """
    spark = updates_df.sparkSession
    staging_dir = f"{folder}/parts"
    value_type = updates_df.schema["value"].dataType
    part_type = "struct<part: bigint, value: {0}, is_new: boolean, old: {0}>".format(
        value_type.simpleString()
    )
    # Values pass through Python as opaque JSON strings, so decimals and large integers keep their precision.
    serialized_df = updates_df.select(
        "key", col("part").cast("long"), col("version").cast("long"), to_json("value")
    )
    pool_count = max(_FEWEST_POOLS, math.ceil((fixed_keys or 0) / KEYS_PER_POOL))
    pool_id = (
        xxhash64("key")
        if fixed_keys is None
        else pmod(xxhash64("key"), lit(pool_count))
    )
    changed_df = (
        stream_append_only_folder(spark, staging_dir, _STAGING_SCHEMA)
        .repartition(pool_id)
        # Spark converts each column to pandas on every call, so pack each update into one column after the shuffle.
        .select(pool_id.alias("pool"), to_json(struct("*")).alias("revision"))
        .groupBy("pool")
        .applyInPandasWithState(
            _make_state_updater(reach),
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn(
            "parts", from_json("parts", f"array<{part_type}>", {"mode": "FAILFAST"})
        )
    )

    def write_to_staging(batch_df: DataFrame, _: int) -> None:
        batch_df.toDF("key", "part", "version", "value").write.mode("append").parquet(
            staging_dir
        )

    return [
        StreamStep(
            serialized_df, f"{folder}/checkpoints/parts", write_to_staging, "update"
        ),
        StreamStep(changed_df, f"{folder}/checkpoints/keys", on_batch, "update"),
    ]


def replay_by_key(
    effects_df: DataFrame,
    openings: DataFrame,
    compose: Callable[[Column, Column], Column],
    folder: str,
    on_batch: BatchHandler,
    adds_keys: bool,
) -> list[StreamStep]:
    """Build the steps that pass `on_batch` each changed `key` with the combined `effect` of its initial state and log.

    `effects_df` is a stream of `key`, `seq` and a struct `effect`, possibly out of order and with duplicates.
    `openings` is a static table of each `key` and its initial `effect`. `compose` combines an earlier and a later
    effect and must be associative, so that a late row replays only one `seq` range instead of the rest of the log.
    Unless `adds_keys` is set, nearly all keys in the log should be present in `openings`.

    `before` is the key's effect as of the previous micro-batch, or null for a new key. It is computed only if read.
    """
    effect_type = effects_df.schema.toNullable()["effect"].dataType

    def fold_effects(sorted_effects: Column) -> Column:
        def merge(acc: Column, effect: Column) -> Column:
            return when(acc.isNull(), effect).otherwise(
                compose(acc, effect).cast(effect_type)
            )

        return aggregate(sorted_effects, lit(None).cast(effect_type), merge)

    initial_df, key_count = stream_static_rows(
        openings.select("key", col("effect").cast(effect_type)), f"{folder}/openings"
    )
    part = coalesce(shiftright("seq", SEQ_RANGE_BITS), lit(_INITIAL_STATE_PART)).alias(
        "part"
    )
    entries = collect_set(struct("seq", "effect"))
    updates_df = (
        effects_df.unionByName(initial_df, allowMissingColumns=True)
        .where(col("key").isNotNull())
        .groupBy("key", part)
        .agg(
            size(entries).alias("version"),
            fold_effects(sort_array(entries)["effect"]).alias("value"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        old_values = transform(
            "parts",
            lambda part: when(part["is_new"], part["old"]).otherwise(part["value"]),
        )
        # The explode prevents Spark from re-evaluating the fold for each field read from the result.
        effect = explode(array(fold_effects(col("parts.value")))).alias("effect")
        on_batch(
            batch_df.select(
                "key", effect, fold_effects(array_compact(old_values)).alias("before")
            ),
            batch_id,
        )

    key_capacity = (
        _room_for_keys(effects_df.sparkSession, folder, key_count)
        if adds_keys
        else key_count
    )
    return collect_parts_by_key(
        updates_df, folder, process_batch, fixed_keys=key_capacity
    )


def _room_for_keys(spark: SparkSession, folder: str, openings: int) -> int | None:
    """Return the key capacity used to size the pools when the log can add keys. It is persisted on the first run.

    There may be few or no initial keys, so capacity also scales with the number of state partitions, which is chosen
    for the stream's eventual size. Checkpoints created without a capacity get None and keep one state entry per key.
    """
    capacity_path = f"{folder}/checkpoints/room_for_keys.json"
    if not files.exists(spark, capacity_path):
        if files.exists(spark, f"{folder}/checkpoints/keys"):
            return None
        partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
        files.write_json(
            spark,
            capacity_path,
            max(openings, partition_count * _FEWEST_POOLS * KEYS_PER_POOL),
        )
    return files.read_json(spark, capacity_path)


def _make_state_updater(reach: int | None) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the state update function. Closures are pickled by value, so executors do not need this package."""

    def serialize_parts(
        parts: dict[int, tuple[int, str]], old_values: dict[int, str]
    ) -> str:
        ids = sorted(parts)
        if reach is not None:
            ids = ids[
                max(ids.index(min(old_values)) - reach, 0) : ids.index(max(old_values))
                + reach
                + 1
            ]
        format_entry = '{{"part":{},"value":{},"is_new":{},"old":{}}}'.format
        entries = (
            format_entry(
                n, parts[n][1], json.dumps(n in old_values), old_values.get(n, "null")
            )
            for n in ids
        )
        return f"[{','.join(entries)}]"

    def update_state(
        _: tuple[int], updates: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        parts_by_key = defaultdict(dict)
        old_values_by_key = defaultdict(dict)
        for key, part, version, value in zip(*state.get) if state.exists else ():
            parts_by_key[key][part] = (version, value)
        for payload in (
            payload for pdf in updates for payload in pdf["revision"].tolist()
        ):
            key, part, version, value = json.loads(payload).values()
            if part not in parts_by_key[key] or version > parts_by_key[key][part][0]:
                old_values_by_key[key].setdefault(
                    part, parts_by_key[key].get(part, (None, "null"))[1]
                )
                parts_by_key[key][part] = (version, value)
        if old_values_by_key:
            rows = (
                (key, part, *current)
                for key, parts in parts_by_key.items()
                for part, current in parts.items()
            )
            state.update(tuple(map(list, zip(*rows))))
            parts_json = [
                serialize_parts(parts_by_key[key], values)
                for key, values in old_values_by_key.items()
            ]
            yield pd.DataFrame({"key": list(old_values_by_key), "parts": parts_json})

    return update_state
