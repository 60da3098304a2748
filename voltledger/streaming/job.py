"""Shared support for streaming jobs: output directory, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from voltledger.limits import get_max_parallelism
from voltledger.scratch import materialize
from voltledger.session import create_empty_df, session_settings
from voltledger.storage.folders import Folder, batched_listing, escape_glob_path
from voltledger.storage.table import Table

# RocksDB keeps state off the executor heap; changelog checkpoints upload only each batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that write micro-batches to tables beside the checkpoint in ``folder``.

    On restart, Spark retries the unfinished batch with the same ID, so :meth:`apply` must be
    idempotent, even after a partial run.
    """

    output_mode = "append"
    # Whether the query's state grows with the data and may exceed available memory.
    has_large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch, which is already materialized and cheap to reuse."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        state_store_conf = {
            "spark.sql.shuffle.partitions": str(get_max_parallelism(self.spark))
        }
        if self.has_large_state:
            for name, default in _ROCKSDB_STATE_STORE_CONF.items():
                state_store_conf[name] = self.spark.conf.get(name, default)
        # The query captures the session configuration when it starts.
        with session_settings(self.spark, state_store_conf):
            return writer.start()

    def run(self, **trigger: str | bool) -> None:
        """Start the query and block until it terminates."""
        # A file source lists each batch's files again, using the session that defined it.
        with batched_listing(self.spark):
            self.start(**trigger).awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.run(availableNow=True)
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        # Stateful streams disable adaptive query execution; re-enable it for this batch-only work.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.apply(materialized_df, batch_id)


class BatchLog:
    """An append-only table partitioned by batch ID. A retried batch overwrites its own partition.

    ``section`` optionally names an integer column to use as the top-level partition column.
    """

    def __init__(self, spark: SparkSession, path: str, section: str | None = None):
        self._folder = Folder(spark, path)
        self._sections = [section] if section else []

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Write one batch and return its row count."""
        observation = Observation()
        rebalanced_df = df.hint("rebalance", *self._sections) if self._sections else df
        observed_df = rebalanced_df.observe(observation, count("*").alias("n_rows"))
        writer = observed_df.withColumn("batch_id", lit(batch_id)).write
        writer = writer.partitionBy(*self._sections, "batch_id")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, "overwrite"
        )
        return observation.get["n_rows"]

    def read(self, schema: StructType, batch_id: int | None = None) -> DataFrame:
        """Read all batches, or only the given one, including the ``batch_id`` column."""
        folder = (
            self._folder if batch_id is None else self._folder / f"batch_id={batch_id}"
        )
        return self._scan(schema, [folder])

    def read_sections(self, schema: StructType, sections: Iterable[int]) -> DataFrame:
        """Read the given top-level partitions without listing the files of the others."""
        return self._scan(
            schema, [self._folder / f"{self._sections[0]}={n}" for n in sections]
        )

    def _scan(self, schema: StructType, folders: list[Folder]) -> DataFrame:
        spark = self._folder.spark
        stored_schema = StructType(list(schema)).add("batch_id", "long")
        paths = [escape_glob_path(folder.path) for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(spark, stored_schema)
        with batched_listing(spark):
            return (
                spark.read.schema(stored_schema)
                .option("basePath", self._folder.path)
                .parquet(*paths)
            )


def read_or_empty(table: Table, schema: StructType) -> DataFrame:
    """Read the table, or return an empty DataFrame if no batch has written it yet."""
    return (
        table.read().select(*schema.names)
        if table.exists()
        else create_empty_df(table.spark, schema)
    )
