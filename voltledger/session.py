"""Spark session setup, scoped configuration overrides and concurrent execution helpers."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltledger.limits import MAX_SORTED_SPLIT_BYTES

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # A load compiles a few hundred classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; no job depends on them for correctness."""
    builder = SparkSession.builder.appName("voltledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group and scheduler pool. A failure is raised after all steps
    finish. The steps share the session, so no two of them may change the same setting.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so that each split can be sorted in memory."""
    return session_settings(
        spark, _cap_to_sortable_size(spark, "spark.sql.files.maxPartitionBytes")
    )


def limit_shuffle_partition_size(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily shuffle into at least ``min_partitions``, coalescing only small partitions."""
    partition_count_keys = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    )
    current_partitions = int(
        spark.conf.get(partition_count_keys[0], None)
        or spark.conf.get(partition_count_keys[1])
    )
    size_setting = _cap_to_sortable_size(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return session_settings(
        spark,
        size_setting
        | dict.fromkeys(
            partition_count_keys, str(max(current_partitions, min_partitions))
        ),
    )


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily use small splits, with a shuffle partition per split, for aggregating ``df``.

    ``df`` should be a scan or a checkpoint, whose splits are known without reading the data.
    """
    spark = df.sparkSession
    with limit_split_size(spark), limit_shuffle_partition_size(
        spark, df.select("*").rdd.getNumPartitions()
    ):
        yield


def get_setting_bytes(spark: SparkSession, config_key: str) -> int:
    """Read a size setting and convert its value, such as ``16m``, to bytes."""
    number, unit = re.match(
        "([0-9]+)([kmgtp]?)", spark.conf.get(config_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _cap_to_sortable_size(spark: SparkSession, config_key: str) -> dict[str, str]:
    """Return an override that caps a byte-size setting at the per-task sort limit."""
    return {
        config_key: str(
            min(get_setting_bytes(spark, config_key), MAX_SORTED_SPLIT_BYTES.of(spark))
        )
    }
