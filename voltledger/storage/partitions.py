"""Balanced partitioned writes, and partition value encoding for lossless round trips."""

import hashlib
import math
import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    md5,
    octet_length,
    regexp_count,
    replace,
    sha2,
    try_url_decode,
    url_encode,
    when,
)

from voltledger.limits import get_task_count
from voltledger.session import (
    session_settings,
    get_setting_bytes,
    limit_shuffle_partition_size,
    limit_split_size,
)

_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Opening a small file costs more than writing it, so use every core even for small datasets.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
}
# Coalescing small shuffle partitions is free, but splitting a large one multiplies its files.
_SHUFFLE_PARTITIONS_PER_TASK = 4
# A file is small if Spark's open cost exceeds 64 times its size. Coalescing 16 tasks of such files
# then yields at most about a quarter of a split.
_SMALL_FILE_FACTOR = 64
_TASK_COALESCE_FACTOR = 16
# Above this many values for a column, fall back to listing all of its partition directories.
_MAX_GLOB_ALTERNATIVES = 64
# Most file systems limit directory names to 255 bytes, which must also fit the column name.
_MAX_LABEL_BYTES = 220
# Any other byte may expand to three bytes when escaped in a label.
_SAFE_CHAR_PATTERN = "[A-Za-z0-9 ]"
DIGEST_MARKER = "~~"


def encode_partition_label(value: Column) -> Column:
    """Encode a partition value as a directory-safe label. Safe values are left unchanged.

    Spark reads empty strings and its null marker back as null, and ignores directories ending in
    ``._COPYING_``. A JVM without a UTF-8 locale corrupts accented characters. Such values are
    URL-encoded with ``~`` in place of ``%``, plus a trailing ``~``, as in ``FOR~C3~87A~``. A value
    too long for a directory name is replaced by its SHA-256 digest followed by ``~~``.
    """
    is_ascii = length(value) == octet_length(value)
    is_safe = is_ascii & (value != "") & ~value.endswith("_") & ~value.endswith("~")
    encoded = concat(replace(url_encode(value), lit("%"), lit("~")), lit("~"))
    digest = concat(sha2(value, 256), lit(DIGEST_MARKER))
    return (
        when(exceeds_label_limit(value), digest).when(is_safe, value).otherwise(encoded)
    )


def exceeds_label_limit(value: Column) -> Column:
    """Check whether a value needs a hashed label, and so must also be stored in the rows."""
    max_encoded_bytes = 3 * octet_length(value)
    n_safe_chars = regexp_count(value, lit(_SAFE_CHAR_PATTERN))
    return (max_encoded_bytes > _MAX_LABEL_BYTES) & (
        max_encoded_bytes - 2 * n_safe_chars > _MAX_LABEL_BYTES
    )


def decode_partition_label(label: Column) -> Column:
    """Decode a label from :func:`encode_partition_label`; return null for a hashed label."""
    encoded = replace(left(label, length(label) - 1), lit("~"), lit("%"))
    return when(label.endswith("~"), try_url_decode(encoded)).otherwise(label)


def partition_digest(labels: Iterable[Column]) -> Column:
    """Return a null-safe MD5 hash of a partition's labels.

    Jobs that share a scan evaluate its partition filter concurrently from multiple threads, so
    this avoids stateful functions such as ``to_json``.
    """
    parts = [coalesce(F.hex(label.cast("string")), lit("null")) for label in labels]
    return md5(concat_ws(",", *parts))


def build_partition_glob(
    partition_by: Sequence[str], filters: Mapping[str, Collection]
) -> str:
    """Build a glob for the partitions matching ``filters``; an empty string means all partitions.

    The glob may match extra directories, so it reduces file listing but does not replace a filter.
    """
    segments, depth = [], 0
    for column in partition_by:
        patterns = sorted(set(map(_value_glob, filters.get(column, ()))))
        if 0 < len(patterns) <= _MAX_GLOB_ALTERNATIVES and "*" not in patterns:
            segments.append(f"{column}={{{','.join(patterns)}}}")
            depth = len(segments)
        else:
            segments.append(f"{column}=*")
    return "/".join(segments[:depth])


def coalesce_small_files(scan_df: DataFrame) -> DataFrame:
    """Coalesce the small files in a file scan into fewer tasks.

    Spark counts every file as at least 4 MB when packing tasks, so a table with small partitions
    gets one task for every few files. Larger files are not coalesced: Spark sorts files by size,
    so coalescing them would put all the largest files in one task.
    """
    spark = scan_df.sparkSession
    open_cost = get_setting_bytes(spark, "spark.sql.files.openCostInBytes")
    is_small = (
        scan_df.metadataColumn("_metadata")["file_size"]
        < open_cost // _SMALL_FILE_FACTOR
    )
    small_files_df = scan_df.filter(is_small)
    n_partitions = math.ceil(
        small_files_df.rdd.getNumPartitions() / _TASK_COALESCE_FACTOR
    )
    coalesced_df = small_files_df.coalesce(
        max(n_partitions, spark.sparkContext.defaultParallelism)
    )
    return scan_df.filter(~is_small).union(coalesced_df)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    mode: str = "errorifexists",
    rebalance: bool = True,
    **options: str,
) -> None:
    """Write one file per small partition, and split large partitions across multiple tasks.

    With ``rebalance=False`` there is no shuffle: each task writes a file per partition in its data.
    """
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and rebalance else rows
    )
    with session_settings(rows.sparkSession, _WRITE_SETTINGS if partition_by else {}):
        output_df.write.save(path, file_format, mode, list(partition_by), **options)


@contextmanager
def small_writers(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Keep tasks small enough to sort by partition while writing up to ``n_rows`` rows."""
    n_partitions = _SHUFFLE_PARTITIONS_PER_TASK * get_task_count(spark, n_rows)
    with limit_split_size(spark), limit_shuffle_partition_size(spark, n_partitions):
        yield


def _value_glob(value: object) -> str:
    """Build a glob for a value's label. Only ASCII alphanumerics are sure to remain unescaped."""
    text = str(value) if type(value) in (str, int) else ""
    if (
        3 * len(text.encode()) - 2 * len(re.findall(_SAFE_CHAR_PATTERN, text))
        > _MAX_LABEL_BYTES
    ):
        return hashlib.sha256(text.encode()).hexdigest() + DIGEST_MARKER
    return (
        text
        if text.isascii() and text.isalnum()
        else re.sub("[^A-Za-z0-9]+", "*", f"{text}~")
    )
