"""Audits of the values that the load averages, overwrites or zero-fills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from voltledger.operators.cleaning import has_pivot_key, cast_readings
from voltledger.operators.group_sizes import repartition_by_group
from voltledger.operators.indicators import aggregate_indicators, unpivot_indicators
from voltledger.operators.pivoting import fill_indicators, pivot_indicators
from voltledger.operators.precedence import merge_feeds
from voltledger.operators.quality import DEFAULT_RULES, ValidationRules
from voltledger.schema import FACT_KEY, FEEDS, INDICATOR_COLUMNS, PIVOT_KEY
from voltledger.scratch import materialize

_MEAN_DECIMALS = 9
_STAGE_COUNT_COLUMNS = ("n_read", "n_cleaned", "n_wide", "n_kept")


def count_rows_by_stage(raw: DataFrame) -> DataFrame:
    """Count rows read, cleaned, pivoted and kept, per feed and for ``all``, in a single scan."""
    is_pivotable = col("complete") & has_pivot_key()
    pivot_counts = (
        cast_readings(raw)
        .withColumn("placed", is_pivotable)
        .groupBy(
            "feed", "placed", *[when(col("placed"), col(c)).alias(c) for c in PIVOT_KEY]
        )
        .agg(count("*").alias("n_read"), count_if("complete").alias("n_cleaned"))
        .withColumn("n_wide", col("placed").cast("long"))
    )
    fact_counts = pivot_counts.groupBy(*FACT_KEY).agg(
        *[
            F.sum(when(col("feed") == feed, col(stage))).alias(f"{feed}_{stage}")
            for feed in FEEDS
            for stage in ("n_read", "n_cleaned", "n_wide")
        ]
    )
    preferred_feed = coalesce(
        *[when(col(f"{feed}_n_wide") > 0, feed) for feed in reversed(FEEDS)]
    )
    fact_counts = fact_counts.withColumns(
        {f"{feed}_n_kept": (preferred_feed == feed).cast("long") for feed in FEEDS}
    )

    def build_summary_row(label: str, feeds: tuple[str, ...]) -> Column:
        totals = [
            sum(coalesce(F.sum(f"{feed}_{stage}"), lit(0)) for feed in feeds).alias(
                stage
            )
            for stage in _STAGE_COUNT_COLUMNS
        ]
        return struct(lit(label).alias("feed"), *totals)

    summary_rows = array(
        *[build_summary_row(feed, (feed,)) for feed in FEEDS],
        build_summary_row("all", FEEDS),
    )
    return fact_counts.agg(summary_rows.alias("lines")).select(inline("lines"))


def find_conflicting_readings(cleaned: DataFrame) -> DataFrame:
    """Find conflicting values within a feed, and flag those whose mean masks a negative value."""
    reading_key = ["feed", *PIVOT_KEY, "indicator"]
    # Most keys occur once, so partial aggregation before the shuffle would only waste memory.
    return (
        repartition_by_group(cleaned.filter(has_pivot_key()), reading_key)
        .groupBy(*reading_key)
        .agg(
            count("*").alias("n_readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            max_by("value", "reading_id").alias("latest_value"),
            F.round(avg("value"), _MEAN_DECIMALS).alias("mean_value"),
        )
        .filter(col("min_value") < col("max_value"))
        .withColumn("hides_negative", (col("min_value") < 0) & (col("mean_value") >= 0))
    )


def resent_figures(cleaned: DataFrame) -> DataFrame:
    """Count each file's distinct reading keys and those already in an earlier file (by name)."""
    reading_key = [*PIVOT_KEY, "indicator"]
    file_keys = materialize(
        cleaned.filter(has_pivot_key()).select("file_name", *reading_key).distinct()
    )
    first_seen = file_keys.groupBy(*reading_key).agg(
        F.min("file_name").alias("file_name")
    )
    totals = file_keys.groupBy("file_name").agg(count("*").alias("n_figures"))
    first_seen_counts = first_seen.groupBy("file_name").agg(count("*").alias("n_first"))
    n_resent = col("n_figures") - coalesce("n_first", lit(0))
    return totals.join(first_seen_counts, "file_name", "left").select(
        "file_name", "n_figures", n_resent.alias("n_resent")
    )


def find_source_conflicts(cleaned: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Find values ``lost``, ``added`` or ``changed`` when an API row overrides a CSV row."""

    def select_feed_row(feed: str) -> Column:
        tax_id = when(col("feed") == feed, col("tax_id"))
        return max_by(struct(*INDICATOR_COLUMNS), tax_id).alias(feed)

    def pair_feed_values(name: str) -> Column:
        return struct(*[col(feed)[name].alias(feed) for feed in FEEDS])

    overlapping = (
        pivot_indicators(cleaned)
        .groupBy(*FACT_KEY)
        .agg(*map(select_feed_row, FEEDS))
        .dropna(subset=FEEDS)
        .withColumns({name: pair_feed_values(name) for name in INDICATOR_COLUMNS})
    )
    unpivoted = unpivot_indicators(
        overlapping,
        FACT_KEY,
        lambda values: {
            f"{feed}_value": F.round(values[feed], _MEAN_DECIMALS) for feed in FEEDS
        },
    )
    csv, api = col("csv_value"), col("api_value")
    conflict_kind = (
        when(csv.isNotNull() & api.isNull(), "lost")
        .when(csv.isNull() & api.isNotNull(), "added")
        .when(F.abs(csv - api) > tolerance, "changed")
    )
    return unpivoted.withColumn("conflict_kind", conflict_kind).dropna(
        subset="conflict_kind"
    )


def measure_zero_fill_impact(
    cleaned: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Compare zero-filled yearly means, as stored, with the means of reported values only."""
    valid_facts = fill_indicators(
        merge_feeds(pivot_indicators(cleaned)), fill=None
    ).filter(rules.passes())
    return aggregate_indicators(
        valid_facts,
        ["distributor", "ref_year"],
        lambda value: {
            "n_rows": count("*"),
            "n_reported": count(value),
            "mean_filled": avg(coalesce(value, lit(0.0))),
            "mean_reported": avg(value),
        },
    )
