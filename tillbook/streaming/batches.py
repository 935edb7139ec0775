"""Exactly-once micro-batch writes to published tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import changed_settings
from tillbook.sources.published_table import PublishedTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark may replay the last one with the same batch ID.

    Publishing with the batch's ``mark`` records in the table that the batch has been applied.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        """The commit metadata that records this batch as applied."""
        return {self.stream_id: self.number}

    def is_new_to(self, table: PublishedTable) -> bool:
        """Return True if this batch has not yet been applied to the table."""
        return table.latest().notes.get(self.stream_id, -1) < self.number


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], object],
    state: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint under the shared folder ``state``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes
    all available data and stops.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            MicroBatch(
                batch_df,
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{state}/checkpoint")


def keep_totals(
    totals: DataFrame,
    table: PublishedTable,
    state: str,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a table keyed by its grouping columns.

    Each batch contains the full totals of the groups it updated, so the upsert is idempotent.
    """
    table.create(totals.schema)
    with lasting_state(totals.sparkSession, partitions):
        return for_each_batch(
            totals, lambda batch: table.upsert(batch.rows), state, every, "update"
        )


@contextmanager
def lasting_state(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily configure the session for starting a stateful stream without a watermark.

    The state is unbounded, so unless the session overrides it, it is stored off-heap in RocksDB
    with changelog checkpointing. The number of state ``partitions`` can't change after the first
    start and defaults to the session's number of shuffle partitions.
    """
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_STORE_CONF.items()
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    # A stream copies the session's settings at startup, so they can be restored afterwards.
    with _start_lock, changed_settings(spark, settings):
        yield
