"""Run a job's streaming queries with the RocksDB state store."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.runtime import scratch_scope

# RocksDB stores state on executor disks and supports point lookups. With changelog checkpointing, each micro-batch
# persists only the keys it changed. These are defaults: values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_DOWNSTREAM_TRIGGER_INTERVAL = "100 milliseconds"
_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class StreamStep:
    """A streaming query definition: its input `rows`, checkpoint location and micro-batch handler.

    Spark retries interrupted batches, so `on_batch` must be idempotent. It should evaluate its batch exactly once,
    because each evaluation runs the stateful operators.
    """

    rows: DataFrame
    checkpoint: str
    on_batch: Callable[[DataFrame, int], object]
    output_mode: str = "append"

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint, with a trigger such as `processingTime="1 minute"`."""
        conf = self.rows.sparkSession.conf
        for key, default in STATE_SETTINGS.items():
            conf.set(key, conf.get(key, default))
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._handle
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.rows.sparkSession):
            self.on_batch(batch_df, batch_id)


@dataclass(frozen=True)
class StreamJob:
    """A pipeline of concurrent steps, each consuming the previous step's output. `result` reads the final output."""

    steps: Sequence[StreamStep]
    result: Callable[[], DataFrame]

    @contextmanager
    def running(self, every: str | None = None) -> Iterator[list[StreamingQuery]]:
        """Start and yield the queries, stopping them on exit.

        `every` is the trigger interval. If omitted, the first query processes only the data already available.
        """
        first_trigger = {"processingTime": every} if every else {"availableNow": True}
        with ExitStack() as stack:
            queries = []
            for step in self.steps:
                queries.append(
                    step.start(
                        **(
                            {"processingTime": every or _DOWNSTREAM_TRIGGER_INTERVAL}
                            if queries
                            else first_trigger
                        )
                    )
                )
                stack.callback(queries[-1].stop)
            yield queries

    def run(self, every: str | None = None) -> DataFrame:
        """Process all available data and return the result. If `every` is set, keep running until stopped."""
        with self.running(every) as queries:
            while all(query.isActive for query in queries):
                queries[0].awaitTermination(_POLL_INTERVAL_SECONDS)
            process_all_available(queries)
        return self.result()


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until every query has processed all available data, raising if any query has failed."""
    for query in queries:
        # Wait twice: the first call may return on a trigger that listed the directory just before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
