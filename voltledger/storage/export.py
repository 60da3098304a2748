"""Export each distributor's full data with a date column, as a DataFrame or downloadable CSVs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    input_file_name,
    lit,
    regexp_replace,
    spark_partition_id,
)

from voltledger.functions.dates import month_start
from voltledger.functions.text import percent_decode
from voltledger.limits import MIN_EXPORT_FILE_ROWS, ROWS_PER_TASK
from voltledger.operators.lookup import join_lookup
from voltledger.scratch import materialize_and_measure
from voltledger.session import session_settings, limit_split_size
from voltledger.storage.folders import Folder
from voltledger.storage.partitions import encode_partition_label
from voltledger.storage.table import Table

# Appended to the distributor name to form the download file name.
DOWNLOAD_SUFFIX = "_dados_completos.csv"

# Partition by a copy of the distributor column so that the original stays in the CSV files.
_FOLDER_COLUMN = "for_distributor"
# Standard CSV, overriding the defaults that trim whitespace or confuse empty strings with null.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Split large distributors into files of tens of megabytes, with or without a shuffle.
_EXPORT_WRITE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.files.maxRecordsPerFile": "500000",
}


class ExportLayout(NamedTuple):
    """Row counts (``n_rows``) per ``distributor``, and whether the export needs a shuffle."""

    sizes: DataFrame
    needs_shuffle: bool


def measure_export_layout(facts_df: DataFrame) -> ExportLayout:
    """Profile the distribution of fact rows in a single scan of the distributor column."""
    with limit_split_size(facts_df.sparkSession):
        return ExportLayout(*_profile_distributors(facts_df))


def read_distributor(table: Table, distributor: str | None) -> DataFrame:
    """Read one distributor's rows using partition pruning, and add ``month_start``."""
    return table.read(distributor=distributor).withColumn("month_start", month_start())


def export_csv(
    facts_df: DataFrame, path: str, layout: ExportLayout | None = None
) -> str:
    """Replace the export at ``path`` and return its data directory, partitioned by distributor.

    Data files are written before the index, so the index never references a missing file.
    The previous export is then moved to ``<path>.retired``, hiding it from readers of ``path``.
    Large inputs that are already clustered by distributor are written without a shuffle, in which
    case even a small distributor may span several files. A precomputed ``layout`` avoids
    a scan; it must cover every distributor in ``facts_df`` and may include others.
    """
    spark = facts_df.sparkSession
    export_df = facts_df.withColumns(
        {"month_start": month_start(), _FOLDER_COLUMN: col("distributor")}
    )
    distributors_df, needs_shuffle = layout or measure_export_layout(facts_df)
    with limit_split_size(spark), session_settings(spark, _EXPORT_WRITE_SETTINGS):
        export_table = _export_table(spark, path, needs_shuffle)
        index_table = _index_table(spark, path)
        export_table.replace(export_df)
    index_table.replace(
        export_table.files()
        .join(
            distributors_df,
            col(_FOLDER_COLUMN) == encode_partition_label(col("distributor")),
        )
        .select(
            "distributor",
            concat("distributor", lit(DOWNLOAD_SUFFIX)).alias("download_name"),
            "path",
            "n_bytes",
        )
    )
    for table in (export_table, index_table):
        table.retire_superseded(Folder(spark, f"{path.rstrip('/')}.retired"))
    return export_table.location()


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported rows. Fact strings are never null, so empty fields become empty strings."""
    return _export_table(spark, path).read().drop(_FOLDER_COLUMN).fillna("")


def read_download_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each exported file's ``distributor``, ``download_name``, ``path`` and ``n_bytes``."""
    return _index_table(spark, path).read()


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Join exported rows to the download index on file path, using the index's distributor."""
    file_path = regexp_replace(
        percent_decode(input_file_name()), "^([^:]+):///", "$1:/"
    )
    export_df = (
        read_export(spark, path).drop("distributor").withColumn("path", file_path)
    )
    return join_lookup(
        export_df, read_download_index(spark, path), ["path"], even_keys=True
    )


def _profile_distributors(facts_df: DataFrame) -> tuple[DataFrame, bool]:
    """Count rows per distributor and check if the data is small or fragmented enough to shuffle."""
    spark = facts_df.sparkSession
    distributors_df, metrics = materialize_and_measure(
        facts_df.select("distributor", spark_partition_id().alias("task"))
        .groupBy("distributor")
        .agg(count("*").alias("n_rows"), count_distinct("task").alias("n_files")),
        n_rows=coalesce(F.sum("n_rows"), lit(0)),
        n_files=coalesce(F.sum("n_files"), lit(0)),
    )
    is_small = metrics["n_rows"] <= ROWS_PER_TASK.of(spark)
    is_fragmented = metrics["n_rows"] < metrics["n_files"] * MIN_EXPORT_FILE_ROWS.of(
        spark
    )
    return distributors_df.select("distributor", "n_rows"), is_small or is_fragmented


def _export_table(spark: SparkSession, path: str, rebalance: bool = True) -> Table:
    return Table(spark, path, [_FOLDER_COLUMN], "csv", _CSV_OPTIONS, rebalance)


def _index_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path.rstrip('/')}/_index")
