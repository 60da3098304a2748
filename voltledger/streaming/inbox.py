"""Streaming ingestion of files delivered to the inbox."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from voltledger.operators.cleaning import clean_readings, has_pivot_key
from voltledger.scratch import materialize, working_tables
from voltledger.session import create_empty_df
from voltledger.sources import csv_files
from voltledger.sources.extracts import SCHEMAS
from voltledger.sources.inbox import Inbox
from voltledger.storage.folders import Folder, escape_glob_path
from voltledger.storage.table import Table
from voltledger.streaming.inputs import FILES_PER_BATCH, read_file_stream
from voltledger.streaming.job import BatchLog, StreamJob, read_or_empty

log = logging.getLogger(__name__)

_ARRIVAL_SCHEMA = "file_name string, n_bytes long"
_POLL_INTERVAL_SECONDS = 10
_TOTALS_KEY = ["distributor", "ref_year", "ref_month", "indicator"]
_TOTALS_COLUMNS = ("n_files", "n_readings", "value_sum")


class InboxWatcher(StreamJob):
    """Ingests each new file exactly once, storing its cleaned readings and updating running totals.

    Each poll of the inbox appends new file names to an arrivals table, which is read as a stream.
    A micro-batch's files are then read like a directory. This splits large files across tasks and
    keeps each file within one batch, so file counts are additive.
    """

    def __init__(
        self, inbox: Inbox, folder: str, files_per_batch: int = FILES_PER_BATCH
    ):
        super().__init__(inbox.spark, folder)
        self.inbox = inbox
        self.files_per_batch = files_per_batch
        self._arrivals = Folder(self.spark, f"{folder}/arrivals")
        self._landing = BatchLog(self.spark, f"{folder}/readings")
        self._skipped = BatchLog(self.spark, f"{folder}/skipped_files")
        self._totals = Table(self.spark, f"{folder}/totals", ["ref_year"])

    def changes(self) -> DataFrame:
        return read_file_stream(
            self.spark, self._arrivals.path, _ARRIVAL_SCHEMA, files_per_batch=1
        )

    def look(self) -> None:
        """Poll the inbox and record new files, skipping empty ones that may still be uploading."""
        new_files_df = materialize(self._unseen().filter(col("n_bytes") > 0))
        if not new_files_df.isEmpty():
            writer = new_files_df.coalesce(1).write.option(
                "maxRecordsPerFile", self.files_per_batch
            )
            writer.parquet(self._arrivals.path, "append")

    def run(self, **trigger: str | bool) -> None:
        Folder(self.spark, self.inbox.path).make()
        self.look()
        query = self.start(**trigger)
        try:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                self.look()
        finally:
            query.stop()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(self.spark) as persist:
            parsed_df = persist(
                csv_files.parse_rows_with_status(self.inbox.passages(batch_df))
            )
            if n_skipped := self._skipped.append(
                csv_files.skipped_files(parsed_df), batch_id
            ):
                log.warning(
                    "batch %d: skipped %d unreadable files", batch_id, n_skipped
                )
            readings_df = _clean_parsed_rows(parsed_df)
            self._landing.append(readings_df, batch_id)
        batch_totals_df = (
            self._landing.read(readings_df.schema, batch_id)
            .groupBy(*_TOTALS_KEY, "batch_id")
            .agg(
                count_distinct("file_name").alias("n_files"),
                count("*").alias("n_readings"),
                F.sum("value").alias("value_sum"),
            )
        )
        self._totals.merge(materialize(batch_totals_df), _merge_batch_totals)

    def result(self) -> DataFrame:
        schema = StructType.fromDDL(
            "distributor string, ref_year int, ref_month int, indicator string, "
            "n_files bigint, n_readings bigint, value_sum double"
        )
        mean_value = col("value_sum") / col("n_readings")
        totals_df = read_or_empty(self._totals, schema)
        return totals_df.withColumn("mean_value", mean_value).drop("value_sum")

    def readings(self) -> DataFrame:
        """Return the readings ingested so far."""
        empty_df = csv_files.files_to_chunks(
            create_empty_df(self.spark, SCHEMAS["inbox_files"])
        )
        return self._landing.read(
            _clean_parsed_rows(csv_files.parse_rows_with_status(empty_df)).schema
        )

    def skipped(self) -> DataFrame:
        """Return the unreadable files, including zero-byte files that never enter a batch."""
        empty_files_df = self._unseen().filter(col("n_bytes") == 0)
        status_df = empty_files_df.select("file_name", lit("empty").alias("status"))
        return (
            self._skipped.read(status_df.schema).drop("batch_id").unionByName(status_df)
        )

    def _unseen(self) -> DataFrame:
        self._arrivals.make()
        seen_df = self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            escape_glob_path(self._arrivals.path)
        )
        return self.inbox.deliveries().join(seen_df, "file_name", "left_anti")


def _clean_parsed_rows(parsed_df: DataFrame) -> DataFrame:
    return clean_readings(csv_files.select_data_rows(parsed_df)).filter(has_pivot_key())


def _merge_batch_totals(stored_df: DataFrame, delivered: DataFrame) -> DataFrame:
    """Add a batch to the running totals. Each stores its last batch ID, making retries a no-op."""
    new_df = delivered.join(stored_df, [*_TOTALS_KEY, "batch_id"], "left_anti")
    return (
        stored_df.unionByName(new_df)
        .groupBy(*_TOTALS_KEY)
        .agg(
            F.max("batch_id").alias("batch_id"),
            *[F.sum(name).alias(name) for name in _TOTALS_COLUMNS],
        )
    )
