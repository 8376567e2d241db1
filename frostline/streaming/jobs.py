"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from frostline.session import defaults
from frostline.sinks.upserts import UpsertTable
from frostline.storage import ScratchSpace, Materializer

# State grows with the result, so store it on disk in RocksDB rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """Handle to a job's running queries. ``read`` returns the current contents of its output table.

    ``held`` contains the resources the job needs while running, which are released when it stops.
    """

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    held: ExitStack = field(default_factory=ExitStack)

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries; the job can be resumed."""
        with self.held:
            for query in self.queries:
                query.stop()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with a ``trigger_interval`` such as ``"5 minutes"``. If ``None``, process available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session configuration when it starts, so these settings are needed only until then.
    with _START_LOCK, defaults(spark, _STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int, Materializer], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch, its ID and a materializer for scratch tables.

    Scratch tables are deleted after each batch, so the stream can run indefinitely.
    """

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(stream_df.sparkSession, "batch") as scratch:
            process_batch(batch_df, batch_id, scratch.store)

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_with_scratch),
        folder,
        trigger_interval,
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    trigger_interval: str | None,
) -> StreamJob:
    """Upsert the rows of a streaming aggregation updated by each micro-batch into ``<folder>/table``."""
    table = UpsertTable(
        aggregated_df.sparkSession, f"{folder}/table", keys, aggregated_df.schema
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits the aggregation state only if the replayed batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.apply(batch_id, updates_df)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob([start(table.spark, writer, folder, trigger_interval)], table.read)


def start_append_stream(
    stream_df: DataFrame, folder: str, trigger_interval: str | None
) -> StreamJob:
    """Append the rows of a stream exactly once to the Parquet table ``<folder>/table``."""
    spark = stream_df.sparkSession
    path = f"{folder}/table"
    query = start(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        folder,
        trigger_interval,
    )
    return StreamJob([query], lambda: spark.read.schema(stream_df.schema).parquet(path))
