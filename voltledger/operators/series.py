"""Monthly time series for distributors and sets. Rows with a month outside 1 to 12 are excluded.

A series has at most one row per calendar month, so window partitions stay small regardless of the
number of underlying facts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    regr_slope,
    row_number,
    sequence,
    when,
)

from voltledger.functions.dates import (
    month_number_to_date,
    to_month_number,
    month_start,
)
from voltledger.functions.numbers import snap_to_zero
from voltledger.functions.scores import is_constant
from voltledger.operators.indicators import (
    aggregate_indicators,
    is_available,
    filter_available_indicators,
)
from voltledger.schema import INDICATORS, SERIES_KEY, SET_KEY

# Two full years is the minimum needed to separate annual seasonality from trend.
MIN_MONTHS = 24


def with_month_number(facts: DataFrame) -> DataFrame:
    """Filter facts to valid calendar months and add ``month_no``."""
    return facts.filter(col("ref_month").between(1, 12)).withColumn(
        "month_no", to_month_number()
    )


def compute_monthly_means(facts: DataFrame) -> DataFrame:
    """Average across sets per distributor, available indicator and observed ``month_no``."""
    monthly_means = aggregate_indicators(
        facts.withColumn("month_no", to_month_number()),
        ["distributor", "month_no"],
        lambda value: {
            "n_rows": count("*"),
            "observed_mean": avg(value),
            "available": is_available(value),
        },
    )
    return (
        monthly_means.withColumn(
            "available", bool_or("available").over(Window.partitionBy(*SERIES_KEY))
        )
        .filter(col("available") & col("month_no").isNotNull())
        .drop("available")
    )


def resample_monthly(observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each missing ``month_no`` between a series' first and last month."""
    month = col("month_no")
    next_month = lead(month).over(Window.partitionBy(*keys).orderBy(month))
    value_cols = [name for name in observed.columns if name not in (*keys, "month_no")]
    return (
        observed.withColumn("_n_missing", coalesce(next_month - month - 1, lit(0)))
        .withColumn("_ahead", explode(sequence(lit(0), "_n_missing")))
        .select(
            *keys,
            (month + col("_ahead")).alias("month_no"),
            *[when(col("_ahead") == 0, col(name)).alias(name) for name in value_cols],
        )
    )


def impute_mean(value_col: str, keys: Sequence[str]) -> Column:
    """Fill nulls in ``value_col`` with the unweighted mean of the series' observed months."""
    return coalesce(value_col, avg(value_col).over(Window.partitionBy(*keys)))


def monthly_series(facts: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per distributor and available indicator."""
    return resample_monthly(compute_monthly_means(facts), SERIES_KEY).select(
        *SERIES_KEY,
        month_number_to_date(col("month_no")).alias("month_start"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
        "observed_mean",
        impute_mean("observed_mean", SERIES_KEY).alias("value"),
    )


def forecast_eligibility(facts: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Flag distributors whose date range is long enough to forecast, and count observed months."""
    first_month = F.min("month_no")
    last_month = F.max("month_no")
    n_months = coalesce(last_month - first_month + 1, lit(0))
    return (
        facts.select("distributor", to_month_number().alias("month_no"))
        .distinct()
        .groupBy("distributor")
        .agg(
            month_number_to_date(first_month).alias("first_month"),
            month_number_to_date(last_month).alias("last_month"),
            n_months.alias("n_months"),
            count("month_no").cast("int").alias("n_observed"),
            (n_months >= min_months).alias("eligible"),
        )
    )


def seasonal_decomposition(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Decompose gap-free series of at least two years into trend, seasonality and remainder.

    Uses classical additive decomposition, with a centred 2x12 moving average as the trend.
    """
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("month_start")
    endpoint_sum = lag("value", 6).over(ordered_window) + lead("value", 6).over(
        ordered_window
    )
    trend = (
        F.sum("value").over(ordered_window.rowsBetween(-5, 5)) + endpoint_sum / 2
    ) / 12
    detrended = col("value") - col("trend")
    month_effect = avg(detrended).over(
        Window.partitionBy(*keys, F.month("month_start"))
    )
    mean_effect = avg(when(col("place") <= 12, col("month_effect"))).over(series_window)
    return (
        series.withColumns(
            {
                "trend": trend,
                "place": row_number().over(ordered_window),
                "n_months": count("*").over(series_window),
            }
        )
        .filter(col("n_months") >= MIN_MONTHS)
        .withColumn("month_effect", month_effect)
        .withColumn("seasonal", col("month_effect") - mean_effect)
        .select(
            *keys,
            "month_start",
            "value",
            snap_to_zero(col("trend")).alias("trend"),
            snap_to_zero(col("seasonal")).alias("seasonal"),
            snap_to_zero(detrended - col("seasonal")).alias("remainder"),
        )
    )


def trailing_year_means(facts: DataFrame) -> DataFrame:
    """Compute each set's rolling means over the current and previous 11 calendar months."""
    trailing_window = (
        Window.partitionBy(*SET_KEY).orderBy("month_no").rangeBetween(-11, 0)
    )
    return with_month_number(facts).select(
        *SET_KEY,
        month_start().alias("month_start"),
        count("*").over(trailing_window).cast("int").alias("n_months"),
        *[
            avg(name).over(trailing_window).alias(f"{code.lower()}_mean")
            for code, name in INDICATORS.items()
        ],
    )


def set_trends(facts: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Compute the annual least-squares slope per set and indicator; positive means worsening."""
    years = col("month_no") / 12

    def build_trend_aggs(value: Column) -> dict[str, Column]:
        slope = when(is_constant(value), 0.0).otherwise(regr_slope(value, years))
        return {
            "n_rows": count("*"),
            "mean_value": avg(value),
            "slope_per_year": snap_to_zero(slope),
        }

    trends = aggregate_indicators(with_month_number(facts), SET_KEY, build_trend_aggs)
    return filter_available_indicators(
        trends.filter(col("n_rows") >= min_months), facts
    )
