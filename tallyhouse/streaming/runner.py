"""Helpers for running ``foreachBatch`` streaming queries with exactly-once table writes."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.compaction import compact
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.table import Table

# State never expires, so use RocksDB to keep it on disk rather than on the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCHES_PER_COMPACTION = 50
_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint location on shared storage. Reuse it to resume the query.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query
            processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a streaming query. Spark may replay the last one after a restart."""

    rows: DataFrame
    number: int
    stream: str

    def is_in(self, table: Table) -> bool:
        """Return whether this micro-batch has already been committed to ``table``."""
        return table.progress.get(self.stream, -1) >= self.number

    @property
    def mark(self) -> dict[str, int]:
        """The progress marker to commit atomically with this micro-batch's rows."""
        return {self.stream: self.number}

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` idempotently, skipping it if this micro-batch is already committed."""
        if not self.is_in(table):
            table.append(df, progress=self.mark)

    def tidy(self, table: Table, cluster_by: Sequence[str] = ()) -> None:
        """Compact the table's small folders every ``_BATCHES_PER_COMPACTION`` micro-batches."""
        if (self.number + 1) % _BATCHES_PER_COMPACTION == 0:
            compact(table, cluster_by)


def start_stream(
    df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch."""
    sc = df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and batch IDs are tied to the checkpoint, so a new checkpoint resets both.
        stream_key = f"stream {sc.getLocalProperty('sql.streaming.queryId')}"
        with scratch_scope():
            write_batch(MicroBatch(batch_df, batch_id, stream_key))

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
    )
    with _temporary_session_conf(df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.start()


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session config temporarily. This suffices because a query copies it at startup."""
    with _start_lock:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
