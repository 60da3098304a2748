"""Parquet extracts used as input to the built-in queries, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.schema import FACT_SCHEMA, RAW_COLUMNS
from voltledger.storage.folders import escape_glob_path

_FACT_FIELDS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in FACT_SCHEMA
)
_RAW_FIELDS = ", ".join(f"{name} string" for name in RAW_COLUMNS)

SCHEMAS = {
    "raw_readings": f"reading_id bigint, feed string, received_at timestamp, {_RAW_FIELDS}",
    "inbox_files": "file_name string, modified_at timestamp, file_bytes binary",
    "api_pages": (
        "response_id bigint, resource_id string, page_offset bigint, fetched_at timestamp, "
        "http_status int, response_body string"
    ),
    "set_months": _FACT_FIELDS,
    "staged_months": (
        f"staged_id bigint, load_id bigint, staged_at timestamp, feed string, {_FACT_FIELDS}"
    ),
    "selections": (
        "selection_id bigint, selected_at timestamp, distributor string, indicator_code string, "
        "ref_year int, what_if_value double"
    ),
    "consumer_counts": (
        "count_id bigint, set_id string, ref_year int, ref_month int, n_consumers int"
    ),
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(f"{data_dir}/{name}.parquet")
    )
