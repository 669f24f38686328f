"""Helpers for streaming from a landing directory and starting ``foreachBatch`` queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundlens.runtime import cached, set_defaults, temporary_setting
from fundlens.sources import storage
from fundlens.sources.schemas import Layout
from fundlens.sources.tables import APPEND, UPSERT, Table

CHECKPOINT_FOLDER = "_checkpoint"

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with read and idempotent write access to the job's tables.

    Spark replays a batch if the job stopped before completing it. Each table accepts one write
    per batch, so a replay performs only the missing writes.
    """

    rows: DataFrame
    number: int
    folder: str

    def read_near(self, layout: Layout, df: DataFrame) -> DataFrame:
        """Read a table's current rows, pruned to the buckets that can match ``df``."""
        table = self._table(layout)
        return table.read(within=table.reach_of(df))

    def append(self, layout: Layout, df: DataFrame) -> None:
        """Append rows to a table."""
        self._table(layout).write_once(df, APPEND, f"batch{self.number}")

    def upsert(self, layout: Layout, df: DataFrame) -> None:
        """Upsert rows by the table's key."""
        self._table(layout).write_once(df, UPSERT, f"batch{self.number}")

    def _table(self, layout: Layout) -> Table:
        return Table(self.rows.sparkSession, self.folder, layout)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir``, oldest first, using the layout's schema."""
    reader = spark.readStream.schema(layout.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(landing_dir))


def start_job(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[MicroBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """
    set_defaults(stream_df.sparkSession, STATE_DEFAULTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but batch joins need it to handle skew.
        aqe_enabled = temporary_setting(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        )
        with aqe_enabled, cached(batch_df):
            # Force evaluation to commit the batch's state. This is required even on a replay
            # where every table has already been written.
            batch_df.count()
            write_batch(MicroBatch(batch_df, batch_id, str(folder)))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", storage.join(folder, CHECKPOINT_FOLDER))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
