"""Order-dependent operators that never process a large group in a single task.

A plain window sorts each group on one executor, so it is used only for groups whose row count is
small. Larger groups are range-partitioned into consecutive slices that are processed
independently, and only one summary row per slice is combined across the group. Group columns must
not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from voltledger.operators.group_sizes import apply_by_group_size
from voltledger.operators.lookup import join_lookup
from voltledger.scratch import materialize

SortOrder = Sequence[Column | str]


def deduplicate_keep_last(
    rows: DataFrame, key: Sequence[str], order_by: SortOrder, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire last row in ascending ``order_by`` order.

    Null keys compare equal. ``extra_aggs`` are computed over all rows of each key.
    This is an aggregation, so a hot key is reduced map-side before the shuffle.
    """
    payload = struct(*[name for name in rows.columns if name not in key])
    deduplicated = rows.groupBy(*key).agg(
        max_by(payload, struct(*order_by)).alias("_kept"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    return deduplicated.select(*key, "_kept.*", *extra_aggs).select(
        *rows.columns, *extra_aggs
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_no``."""
    map_side_limit = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k <= int(map_side_limit):
        # Spark keeps only k rows per group in each task before it shuffles for this window.
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        ranked = rows.withColumn("rank_no", row_number)
    else:
        ranked = rank_within_group(rows, group_cols, order_by)
    return ranked.filter(col("rank_no") <= k)


def rank_within_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    rank_col: str = "rank_no",
    dtype: str = "int",
) -> DataFrame:
    """Number rows from 1 by ``order_by`` in each group, or globally if ``group_cols`` is empty."""
    if not group_cols:
        single_group = rows.withColumn("_all", lit(True))
        return rank_within_group(
            single_group, ["_all"], order_by, rank_col, dtype
        ).drop("_all")
    return add_group_ranks(rows, group_cols, {rank_col: order_by}, dtype)


def add_group_ranks(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_orders: Mapping[str, SortOrder],
    dtype: str = "int",
) -> DataFrame:
    """Add a rank column per entry in ``sort_orders``. Small groups are shuffled only once."""

    def rank_small_groups(df: DataFrame) -> DataFrame:
        for rank_col, order_by in sort_orders.items():
            row_number = F.row_number().over(
                Window.partitionBy(*group_cols).orderBy(*order_by)
            )
            df = df.withColumn(rank_col, row_number.cast(dtype))
        return df

    def rank_large_groups(df: DataFrame) -> DataFrame:
        for rank_col, order_by in sort_orders.items():
            df = _rank_in_slices(df, group_cols, order_by, rank_col, dtype)
        return df

    return apply_by_group_size(
        materialize(rows), group_cols, rank_small_groups, rank_large_groups
    )


def running_total(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add the ``running_total`` of ``value_col`` through the current row, and ``group_total``."""
    totals = {
        "running_total": F.sum(value_col).over(
            _cumulative_window(group_cols, order_by)
        ),
        "group_total": F.sum(value_col).over(Window.partitionBy(*group_cols)),
    }
    return apply_by_group_size(
        materialize(rows),
        group_cols,
        lambda df: df.withColumns(totals),
        lambda df: _running_total_in_slices(df, group_cols, order_by, value_col),
    )


def repartition_balanced(
    rows: DataFrame,
    group_sizes: DataFrame,
    colocate_cols: Sequence[str],
    n_partitions: int,
    partition_col: str,
) -> DataFrame:
    """Shuffle into ``n_partitions`` balanced partitions, each group spanning as few as it needs.

    ``group_sizes`` has the group columns and each group's ``n_rows``, exact or a bound. This avoids
    range partitioning's sampling pass, which computes all rows twice. Rows with the same group and
    ``colocate_cols`` share a partition, whose id is written to ``partition_col``.
    """
    # Hashing minimizes the lookup size and also matches null groups. Colliding groups are merged.
    key = xxhash64(*group_sizes.drop("n_rows").columns).alias("_key")
    key_sizes = group_sizes.groupBy(key, lit(True).alias("_all")).agg(
        F.sum("n_rows").alias("_size")
    )
    key_ranges = running_total(key_sizes, ["_all"], ["_key"], "_size").select(
        "_key",
        ((col("running_total") - col("_size")) / col("group_total")).alias("_start"),
        (col("_size") / col("group_total")).alias("_share"),
    )
    hash_fraction = F.hash(*colocate_cols) / 2**32 + 0.5
    partition_id = (
        (col("_start") + hash_fraction * col("_share")) * n_partitions
    ).cast("int")
    joined = join_lookup(rows.select("*", key), key_ranges, ["_key"], "left")
    return joined.select(
        *rows.drop(partition_col).columns, partition_id.alias(partition_col)
    ).repartitionById(n_partitions, partition_col)


def _rank_in_slices(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    rank_col: str,
    dtype: str,
) -> DataFrame:
    sliced = _slice(rows, group_cols, order_by)
    offset = _slice_offset("_size", group_cols) - col("_first") + 1
    offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(*group_cols, "_slice", offset.alias("_shift"))
    )
    rank = (col("_serial") + col("_shift")).cast(dtype)
    joined = join_lookup(sliced, offsets, [*group_cols, "_slice"], "left")
    return joined.select(*rows.columns, rank.alias(rank_col))


def _running_total_in_slices(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, value_col: str
) -> DataFrame:
    sliced = _slice(rows, group_cols, order_by)
    offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(F.sum(value_col).alias("_size"))
        .select(
            *group_cols,
            "_slice",
            _slice_offset("_size", group_cols).alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*group_cols)).alias("group_total"),
        )
    )
    total = col("_offset") + F.sum(value_col).over(
        _cumulative_window([*group_cols, "_slice"], ["_serial"])
    )
    return sliced.join(offsets, [*group_cols, "_slice"], "left").select(
        *rows.columns, total.alias("running_total"), "group_total"
    )


def _slice(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them stable across both reads.
    ordered = rows.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    positions = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(positions))


def _cumulative_window(group_cols: Sequence[str], order_by: SortOrder) -> WindowSpec:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _slice_offset(size_col: str, group_cols: Sequence[str]) -> Column:
    return F.sum(size_col).over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - col(size_col)
