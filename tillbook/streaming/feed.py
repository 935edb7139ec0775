"""A file-based streaming source, with support for replaying stored tables through it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.folders import Folder
from tillbook.sources.schemas import SOURCE_SCHEMAS
from tillbook.sources.tables import Sources

# Caps the micro-batch size, which also limits how many rows a hot key can send to one task.
DEFAULT_BATCH_BYTES = 8 * 1024**3


class Feed:
    """A landing folder where each table's new rows arrive as Parquet files under ``<table>/``."""

    def __init__(
        self, spark: SparkSession, path: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._batch_bytes = batch_bytes

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame of a table's incoming rows, using its declared schema."""
        landing_folder = self.folder / table
        landing_folder.create()
        return (
            self.spark.readStream.schema(SOURCE_SCHEMAS[table])
            .options(recursiveFileLookup=True, maxBytesPerTrigger=self._batch_bytes)
            .parquet(landing_folder.path)
        )


def replay(
    sources: Sources,
    tables: Sequence[str],
    feed: Feed,
    start_query: Callable[[], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Backfill a stream by landing stored tables in the feed as ``num_deliveries`` hash partitions.

    ``start_query`` must start a query that stops once it has caught up. It is called after each
    delivery, so the query resumes from its checkpoint as it would in a scheduled run.
    """
    with feed.folder.make_child("replay") as staging_folder:
        for table in tables:
            df = sources[table]
            deliveries_df = df.withColumn(
                "delivery", pmod(xxhash64(*df.columns), num_deliveries)
            )
            deliveries_df.write.partitionBy("delivery").parquet(
                (staging_folder / table).path
            )
        landing_folders = {
            table: (feed.folder / table).make_child("replay") for table in tables
        }
        for delivery_id in range(num_deliveries):
            for table in tables:
                partition_path = f"{table}/delivery={delivery_id}"
                if (staging_folder / partition_path).exists():
                    staging_folder.hand_over(partition_path, landing_folders[table])
            start_query().awaitTermination()
