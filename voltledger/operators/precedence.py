"""Precedence rules for deduplicating rows delivered for the same set and month.

Rows are kept or dropped whole: a kept row with only FEC does not inherit DEC from a dropped row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, lit

from voltledger.functions.dates import month_bitmap_bucket
from voltledger.operators.ordering import (
    SortOrder,
    deduplicate_keep_last,
    repartition_balanced,
)
from voltledger.operators.quality import DEFAULT_RULES, ValidationRules, check_schema
from voltledger.schema import FACT_KEY, FEEDS, INDICATOR_COLUMNS, SET_KEY

DELIVERY_ORDER = ("staged_at", "staged_id")


def source_precedence_order() -> list[Column]:
    """Return sort keys in ascending precedence: paged feed over files, then the higher tax id."""
    return [array_position(lit(list(FEEDS)), col("feed")), col("tax_id")]


def deduplicate_set_months(
    rows: DataFrame,
    order_by: SortOrder,
    n_tasks: int | None = None,
    group_sizes: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Apply :func:`deduplicate_keep_last` per set and month, for data with few duplicates per key.

    Map-side deduplication would remove little, so rows are sorted only once, after the shuffle.
    Partitioning by set and year keeps repeated strings together for better shuffle compression.
    With ``n_tasks``, each task sorts a balanced range of sets, co-locating a distributor's rows.
    Range bounds take an extra pass, unless ``group_sizes`` provides each distributor's ``n_rows``.
    """
    partition_cols = [*SET_KEY, "ref_year", "_block"]
    bucketed = rows.withColumn("_block", month_bitmap_bucket())
    if not n_tasks:
        bucketed = bucketed.repartition(*partition_cols)
    elif group_sizes is None:
        bucketed = bucketed.repartitionByRange(n_tasks, *partition_cols)
    else:
        bucketed = repartition_balanced(
            bucketed, group_sizes, partition_cols, n_tasks, "_block"
        )
    # Put the most selective column first to minimize sort comparisons.
    dedup_keys = sorted(FACT_KEY, key=lambda name: name != "set_id")
    return deduplicate_keep_last(
        bucketed, [*dedup_keys, "_block"], order_by, **extra_aggs
    ).drop("_block")


def merge_feeds(
    wide: DataFrame, n_tasks: int | None = None, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate standardized rows per set and month by source precedence."""
    return deduplicate_set_months(
        wide, source_precedence_order(), n_tasks, **extra_aggs
    )


def merge_staged_sources(staged: DataFrame) -> DataFrame:
    """Deduplicate staged rows per set and month by source, then arrival, adding ``n_replaced``."""
    order_by = [*source_precedence_order(), "staged_id"]
    return deduplicate_keep_last(
        staged.distinct(), FACT_KEY, order_by, n_replaced=count("*") - 1
    )


def filter_valid_deliveries(
    staged: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the staged rows that pass validation, with null indicators filled with 0."""
    check_schema(staged, rules)
    return staged.filter(rules.passes()).fillna(0.0, INDICATOR_COLUMNS)


def get_latest_deliveries(
    staged: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the most recently delivered valid row for each set and month."""
    return deduplicate_keep_last(
        filter_valid_deliveries(staged, rules), FACT_KEY, DELIVERY_ORDER
    )


def with_delivery_order(facts: DataFrame) -> DataFrame:
    """Add ``staged_at`` and ``staged_id`` if missing. Both are null until a delivery is merged."""
    if set(DELIVERY_ORDER) <= set(facts.columns):
        return facts
    dtypes = dict(zip(DELIVERY_ORDER, ("timestamp", "bigint")))
    return facts.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )


def newest_of(
    existing: DataFrame,
    delivered: DataFrame,
    n_tasks: int | None = None,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Upsert deliveries, keeping the latest row per set and month. Full-load rows rank as oldest.

    ``n_tasks`` and ``group_sizes`` are passed to :func:`deduplicate_set_months`.
    """
    # Deliveries can contain any number of duplicates per month, so deduplicate them first.
    latest = deduplicate_keep_last(delivered, FACT_KEY, DELIVERY_ORDER)
    combined = existing.unionByName(latest, allowMissingColumns=True)
    return deduplicate_set_months(combined, DELIVERY_ORDER, n_tasks, group_sizes)
