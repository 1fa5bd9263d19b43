"""Start streaming queries and await their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelftrace.session import default_settings
from shelftrace.sinks.tables import Table
from shelftrace.storage import is_local_mode, working_tables

# Without a watermark, state grows with the history, so it is kept on disk rather than on the heap.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Started streaming queries and a ``read`` function that returns their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and return the output. Any failure stops them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return STATE_SETTINGS
    # State partitions are never coalesced, and Spark's default of 200 is meant for a cluster.
    cores = str(spark.sparkContext.defaultParallelism)
    return STATE_SETTINGS | {"spark.sql.shuffle.partitions": cores}


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session's settings when it starts.
    with default_settings(spark, _get_state_settings(spark)):
        return writer.trigger(**trigger).start(checkpointLocation=f"{path}.checkpoint")


def start_append_stream(
    stream: DataFrame, table: Table, every: str | None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running. Otherwise it
    stops after processing all available data.
    """
    writer = stream.writeStream.format("parquet").option("path", table.path)
    return _start_query(
        table.spark, writer.partitionBy(*table.folders), table.path, every
    )


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The checkpoint is stored next to ``path``. The last batch may be replayed after a restart, so
    ``process_batch`` must be idempotent. Scratch tables are deleted after each batch.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with working_tables(stream.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    return _start_query(stream.sparkSession, writer, path, every)
