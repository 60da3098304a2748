"""Change detection and revision history for deliveries against the stored facts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    floor,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from voltledger.functions.dates import month_bitmask, month_bitmap_bucket
from voltledger.functions.text import concat_matching_names
from voltledger.operators.lookup import join_lookup
from voltledger.operators.precedence import (
    DELIVERY_ORDER,
    get_latest_deliveries,
    filter_valid_deliveries,
    with_delivery_order,
)
from voltledger.operators.quality import DEFAULT_RULES, ValidationRules
from voltledger.operators.runs import collapse_runs
from voltledger.schema import FACT_KEY, INDICATOR_COLUMNS, SET_KEY
from voltledger.scratch import write_out

_COMPARED_COLUMNS = ("tax_id", "set_name", *INDICATOR_COLUMNS)
_MICROS_PER_DAY = 86_400_000_000
# Sentinel position for existing rows; sorts before every timestamp.
_UNBOUNDED_START = -(2**63)


def preview_changes(
    facts: DataFrame, staged: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Classify the latest valid staged row per key as ``insert``, ``update`` or ``same``.

    A row is ``stale``, and would change nothing, if a later delivery has already been merged.
    """
    existing = with_delivery_order(facts).select(
        *FACT_KEY,
        struct(*_COMPARED_COLUMNS, struct(*DELIVERY_ORDER).alias("delivery")).alias(
            "old"
        ),
    )
    old = col("old")
    changed_cols = concat_matching_names(
        {name: ~old[name].eqNullSafe(col(name)) for name in _COMPARED_COLUMNS}
    )
    change_kind = (
        when(old.isNull(), "insert")
        .when(old["delivery"] > struct(*DELIVERY_ORDER), "stale")
        .when(changed_cols == "", "same")
        .otherwise("update")
    )
    return (
        get_latest_deliveries(staged, rules)
        .join(existing, list(FACT_KEY), "left")
        .select(
            *FACT_KEY,
            "staged_id",
            change_kind.alias("change_kind"),
            when(old.isNotNull(), changed_cols).alias("changed_columns"),
            old["ind_dec"].alias("old_dec"),
            col("ind_dec").alias("new_dec"),
        )
    )


def build_revision_history(
    facts: DataFrame, staged: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history per set and month. Versions last from delivery to next change.

    The stored row is the first version and has no ``valid_from``; the last has no ``valid_to``.
    Most months have no deliveries and skip the sort.
    """
    valid_deliveries = filter_valid_deliveries(staged, rules)
    delivered = valid_deliveries.groupBy(
        *FACT_KEY, unix_micros("staged_at").alias("since")
    ).agg(*[max_by(name, "staged_id").alias(name) for name in INDICATOR_COLUMNS])
    existing = facts.select(
        *FACT_KEY, lit(_UNBOUNDED_START).alias("since"), *INDICATOR_COLUMNS
    )
    versions = write_out(
        _flag_delivered_months(existing, valid_deliveries).unionByName(
            delivered.withColumn("touched", lit(True))
        )
    )
    revised = collapse_runs(
        versions.filter("touched"),
        FACT_KEY,
        position=col("since"),
        state=INDICATOR_COLUMNS,
        period=floor(col("since") / _MICROS_PER_DAY),
    ).select(
        *FACT_KEY,
        col("run_no").alias("version_no"),
        _position_to_timestamp("run_first").alias("valid_from"),
        _position_to_timestamp("run_next").alias("valid_to"),
        *INDICATOR_COLUMNS,
    )
    unrevised = versions.filter("not touched").drop("since", "touched")
    initial_versions = unrevised.withColumn("version_no", lit(1))
    return revised.unionByName(initial_versions, allowMissingColumns=True)


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions from :func:`build_revision_history` that were valid at ``timestamp``."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    return history.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > timestamp))
    )


def _flag_delivered_months(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Flag existing rows that have a delivery, using a month bitmap lookup per set and year."""
    join_keys = [*SET_KEY, "ref_year", "_block"]
    grouped = delivered.withColumn("_block", month_bitmap_bucket()).groupBy(*join_keys)
    month_bitmaps = grouped.agg(bit_or(month_bitmask()).alias("_months"))
    bucketed = existing.withColumn("_block", month_bitmap_bucket())
    has_delivery = zeroifnull(col("_months").bitwiseAND(month_bitmask())) != 0
    joined = join_lookup(bucketed, month_bitmaps, join_keys, "left", even_keys=True)
    return joined.select(*existing.columns, has_delivery.alias("touched"))


def _position_to_timestamp(position_col: str) -> Column:
    return timestamp_micros(
        when(col(position_col) != _UNBOUNDED_START, col(position_col))
    )
