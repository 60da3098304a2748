"""Exactly-once ingestion of the paginated feed into the landing zone."""

from pyspark.sql import DataFrame

from voltledger.sources.pages import RECORD_KEY, read_feed
from voltledger.storage.findings import Findings
from voltledger.storage.folders import Folder, escape_glob_path


def append_new_records(
    responses: DataFrame, landing_path: str, findings: Findings
) -> DataFrame:
    """Append records not yet in ``landing_path`` and return all records stored there.

    No separate checkpoint is needed: whichever files an interrupted run committed,
    the next run appends only the missing records.
    """
    spark = responses.sparkSession
    records = read_feed(responses, findings)
    reader = spark.read.schema(records.schema)
    if Folder(spark, landing_path).exists():
        records = records.join(
            reader.parquet(escape_glob_path(landing_path)),
            list(RECORD_KEY),
            "left_anti",
        )
    records.write.mode("append").parquet(landing_path)
    return reader.parquet(escape_glob_path(landing_path))
