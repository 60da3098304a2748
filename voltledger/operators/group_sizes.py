"""Size-aware processing of skewed groups.

A window or an array is the cheapest way to process a group, but it puts the whole group in one
task. Groups are therefore counted first, and only oversized ones use a more expensive fallback.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from voltledger.limits import MAX_GROUP_ROWS, get_task_count
from voltledger.operators.lookup import Lookup

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame, group_cols: Sequence[str], small_fn: Transform, large_fn: Transform
) -> DataFrame:
    """Apply ``small_fn`` to groups that fit in one task and ``large_fn`` to the rest, then union.

    ``df`` is read more than once, so it should be a scan or a checkpoint. Group columns must
    not be null.
    """
    sizes = df.groupBy(*group_cols).agg(count("*").alias("_size"))
    is_oversized = col("_size") > MAX_GROUP_ROWS.of(df.sparkSession)
    oversized = Lookup(sizes.filter(is_oversized).drop("_size"))
    if oversized.is_empty:
        return small_fn(df)

    def join_oversized(how: str) -> DataFrame:
        return oversized.join_to(df, group_cols, how).select(*df.columns)

    return small_fn(join_oversized("left_anti")).unionByName(
        large_fn(join_oversized("left_semi"))
    )


def repartition_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition small groups for a window or aggregation, sizing partitions by row count.

    Spark sizes tasks by compressed bytes, which is a poor estimate of in-memory size.
    ``df`` is counted first, so it should be a scan or a checkpoint.
    """
    return df.repartition(get_task_count(df.sparkSession, df.count()), *group_cols)
