"""Streaming sources: a directory of incoming files, or a replay of historical data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from voltledger.storage.folders import Folder, escape_glob_path

FILES_PER_BATCH = 10_000
N_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files under ``path`` recursively, reading each once regardless of its age."""
    Folder(spark, path).make()
    return spark.readStream.load(
        escape_glob_path(path),
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        maxFileAge="36500d",
    )


def compute_batch_size(n_files: int, n_batches: int = N_BATCHES) -> int:
    """Return the files per batch needed to process ``n_files`` in about ``n_batches`` batches."""
    return min(max(math.ceil(n_files / n_batches), 1), FILES_PER_BATCH)


def replay_as_stream(
    df: DataFrame, arrival_col: str, output_path: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Write ``df`` to a new ``output_path`` and stream it back in about ``n_batches`` batches.

    Files are range-partitioned by ``arrival_col``, and each batch has one file per core.
    """
    spark = df.sparkSession
    n_partitions = n_batches * spark.sparkContext.defaultParallelism
    # A unique tiebreaker lets rows with the same arrival value be split across files.
    indexed_df = df.withColumn("_serial", monotonically_increasing_id())
    indexed_df.repartitionByRange(n_partitions, arrival_col, "_serial").drop(
        "_serial"
    ).write.parquet(output_path)
    n_files = len(
        spark.read.schema(df.schema).parquet(escape_glob_path(output_path)).inputFiles()
    )
    return read_file_stream(
        spark, output_path, df.schema, compute_batch_size(n_files, n_batches)
    )
