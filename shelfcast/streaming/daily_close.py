"""Close each sales day once: publish its final totals and route late-arriving orders to a separate table."""

from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    lit,
    struct,
    timestamp_seconds,
    unix_millis,
    when,
    window,
    zeroifnull,
)

from shelfcast.functions.calendar import SECONDS_PER_DAY
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.functions.rules import null_to_false
from shelfcast.operators import sales
from shelfcast.operators.orders import STATUSES, created_time, has_status
from shelfcast.runtime import run_concurrently, materialize, records_to_dataframe
from shelfcast.sources import files
from shelfcast.sources.schemas import STORE_ORDERS
from shelfcast.streaming.feeds import stream_append_only_folder
from shelfcast.streaming.orders import DAILY_SALES_SCHEMA, DAY_AND_STATUS
from shelfcast.streaming.runner import StreamStep, StreamJob
from shelfcast.streaming.sinks import BEFORE_FIRST_BATCH, ParquetSink

WATERMARK_DELAY_HOURS = 24.0
LATE, POSTDATED = "late", "postdated"

# Spark's watermark starts at the Unix epoch and would drop earlier orders, so event time is measured from year 1.
_FIRST_DATE = "0001-01-01"
_MILLIS_PER_HOUR = 3_600_000
_MILLIS_PER_DAY = 1000 * SECONDS_PER_DAY
_UNIX_EPOCH_MILLIS = (
    date(1970, 1, 1) - date.fromisoformat(_FIRST_DATE)
).days * _MILLIS_PER_DAY


@dataclass(frozen=True)
class _Clock:
    """Stream progress after a micro-batch: the number of `closed_days` since `_FIRST_DATE`, and the next `watermark`.

    Spark drops late rows without exposing them, so the job tracks the watermark to identify them. A micro-batch closes
    the days already passed by the previous batches' watermark, and orders for those days are late from then on.
    """

    batch: int = BEFORE_FIRST_BATCH
    closed_days: int = 0
    watermark: int = 0

    @property
    def due_days(self) -> int:
        return self.watermark // _MILLIS_PER_DAY

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, batch_id: int | str = "latest"
    ) -> "_Clock":
        path = f"{folder}/clock/{batch_id}.json"
        is_new = batch_id == BEFORE_FIRST_BATCH or (
            batch_id == "latest" and not files.exists(spark, path)
        )
        return cls() if is_new else cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, folder: str) -> None:
        for name in (self.batch, "latest"):
            files.write_json(spark, f"{folder}/clock/{name}.json", asdict(self))


def daily_close(
    orders_df: DataFrame,
    folder: str,
    wait_hours: float = WATERMARK_DELAY_HOURS,
    max_lead_hours: float | None = None,
) -> StreamJob:
    """Publish a day's order count and revenue per status once an order dated `wait_hours` after its end arrives.

    Days are watermarked tumbling windows, so a closed day is evicted from state. Its totals are written to
    `closed_days`, and its late-arriving orders are written in full to `late_orders`. Orders with an unparseable
    timestamp or unknown status are skipped and do not advance the watermark.

    A single far-future order closes all earlier days. No data is lost, but their remaining orders become late. File
    sources can guard against this if `max_lead_hours` is set from the first run: an order dated more than that after
    its file's modification time goes to `postdated_orders` and does not advance the watermark. Unlike processing
    time, the modification time is stable across replays.

    The result reconciles these tables with the open days, giving the total and a per-table breakdown for each day
    and status.
    """
    if not wait_hours >= 0:
        raise ValueError(f"The waiting time cannot be {wait_hours} hours.")
    if max_lead_hours is not None and not max_lead_hours >= 0:
        raise ValueError(f"The lead cannot be {max_lead_hours} hours.")
    spark = orders_df.sparkSession
    delay_ms = round(wait_hours * _MILLIS_PER_HOUR)
    checkpoint = f"{folder}/checkpoints/days"
    closed_days_sink = ParquetSink(spark, f"{folder}/closed_days", DAILY_SALES_SCHEMA)
    tracks_postdated = max_lead_hours is not None or files.exists(
        spark, f"{folder}/{POSTDATED}_orders"
    )
    reasons = (LATE, POSTDATED) if tracks_postdated else (LATE,)
    quarantine_sinks = {
        reason: ParquetSink(spark, f"{folder}/{reason}_orders", STORE_ORDERS.ddl)
        for reason in reasons
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = _Clock.read(spark, folder, batch_id - 1)
        metrics = Observation()
        is_late = col("millis") < previous.closed_days * _MILLIS_PER_DAY
        max_event_time = zeroifnull(
            F.max(when(~col("is_postdated"), col("millis")))
        ).alias("newest")
        quarantine_reason = when(col("is_postdated"), POSTDATED).when(is_late, LATE)
        flagged_df = batch_df.observe(metrics, max_event_time).withColumn(
            "reason", quarantine_reason
        )
        output_df = materialize(
            flagged_df.dropna("all", subset=["figures", "reason"]), spark
        )
        outputs = {
            sink: output_df.filter(col("reason") == reason).select("order.*")
            for reason, sink in quarantine_sinks.items()
        }
        outputs[closed_days_sink] = output_df.dropna(subset="figures").select(
            "figures.*"
        )
        run_concurrently(
            spark, *(partial(sink.write, df, batch_id) for sink, df in outputs.items())
        )
        _Clock(
            batch_id,
            previous.due_days,
            max(previous.watermark, metrics.get["newest"] - delay_ms),
        ).save(spark, folder)

    def read_result() -> DataFrame:
        progress = _Clock.read(spark, folder)
        is_committed = col("batch") <= progress.batch
        totals_by_source = {
            "published": closed_days_sink.read().filter(is_committed).drop("batch"),
            **{
                reason: sales.daily_sales(sink.read().filter(is_committed))
                for reason, sink in quarantine_sinks.items()
            },
            "open": _read_open_day_state(spark, checkpoint, progress.batch),
        }
        return _reconcile_daily_totals(totals_by_source, progress.closed_days)

    events_df = (
        orders_df.select(
            *STORE_ORDERS.schema.names,
            _max_allowed_event_time(max_lead_hours).alias("latest_credible"),
        )
        .unionByName(_read_heartbeat_stream(spark, folder), allowMissingColumns=True)
        .filter(has_status(*STATUSES))
        .withColumn("event_time", _event_time())
    )
    is_postdated = null_to_false(unix_millis("event_time") > col("latest_credible"))
    watermarked_df = events_df.filter(~is_postdated).withWatermark(
        "event_time", f"{delay_ms} milliseconds"
    )
    daily_df = sales.daily_sales(watermarked_df, window("event_time", "1 day"))
    totals_df = daily_df.select(
        struct(*DAY_AND_STATUS, "order_count", "revenue").alias("figures")
    )
    order_struct = struct(*STORE_ORDERS.schema.names).alias("order")
    detail_df = events_df.select(
        order_struct,
        unix_millis("event_time").alias("millis"),
        is_postdated.alias("is_postdated"),
    )
    return StreamJob(
        [
            StreamStep(
                totals_df.unionByName(detail_df, allowMissingColumns=True),
                checkpoint,
                process_batch,
            )
        ],
        read_result,
    )


def _event_time() -> Column:
    elapsed = created_time() - lit(_FIRST_DATE).cast("timestamp_ntz")
    return timestamp_seconds(elapsed.cast("decimal(18,6)"))


def _max_allowed_event_time(max_lead_hours: float | None) -> Column:
    """Return the latest event time allowed for orders in the source file, in milliseconds, or null if unbounded."""
    if max_lead_hours is None:
        return lit(None).cast("long")
    file_modified_ms = (
        unix_millis("_metadata.file_modification_time") + _UNIX_EPOCH_MILLIS
    )
    return file_modified_ms + round(max_lead_hours * _MILLIS_PER_HOUR)


def _read_heartbeat_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream of empty files that trigger a micro-batch when a day is due to close.

    Without it, a query that stopped just before closing a day would wait for the next order.
    """
    progress = _Clock.read(spark, folder)
    heartbeat_dir = f"{folder}/wake_up_calls"
    if progress.due_days > progress.closed_days:
        records_to_dataframe(spark, [], STORE_ORDERS.ddl).write.mode("append").parquet(
            heartbeat_dir
        )
    return stream_append_only_folder(spark, heartbeat_dir, STORE_ORDERS.ddl)


def _read_open_day_state(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> DataFrame:
    """Read the running totals of open days from the state store as of `batch_id`."""
    empty_df = records_to_dataframe(spark, [], DAILY_SALES_SCHEMA)
    if batch_id == BEFORE_FIRST_BATCH:
        return empty_df
    state_df = (
        spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    )
    return state_df.select(
        "key.order_date", "key.status", "value.count", "value.sum"
    ).toDF(*empty_df.columns)


def _reconcile_daily_totals(
    sources: dict[str, DataFrame], closed_days: int
) -> DataFrame:
    totals_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("share", lit(name)) for name, df in sources.items()),
    )
    return totals_df.groupBy(*DAY_AND_STATUS).agg(
        (datediff("order_date", lit(_FIRST_DATE).cast("date")) < closed_days).alias(
            "closed"
        ),
        F.sum("order_count").alias("order_count"),
        sum_or_zero("revenue").alias("revenue"),
        *(
            sum_or_zero(when(col("share") == source, col(metric))).alias(
                f"{source}_{suffix}"
            )
            for source in sources
            if source != "open"
            for metric, suffix in (("order_count", "orders"), ("revenue", "revenue"))
        ),
    )
