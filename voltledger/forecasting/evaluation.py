"""Evaluate forecasts against actuals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, row_number, when

from voltledger.forecasting.forecasts import HORIZON, INTERVAL_COLUMNS, forecast_series
from voltledger.functions.dates import month_start
from voltledger.functions.numbers import snap_to_zero
from voltledger.operators.indicators import aggregate_indicators
from voltledger.operators.series import MIN_MONTHS, impute_mean
from voltledger.schema import SERIES_KEY
from voltledger.scratch import materialize

_MONTH_KEY = [*SERIES_KEY, "month_start"]


def backtest(series: DataFrame) -> DataFrame:
    """Hold out each series' last year and score its forecast against a seasonal naive baseline.

    Gaps in the training data are re-imputed from the training months only, to prevent leakage
    from the holdout year. Only observed holdout months are scored.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    n_train = (count("*").over(Window.partitionBy(*SERIES_KEY)) - HORIZON).cast("int")
    split_series = materialize(
        series.withColumn("n_train", n_train)
        .filter(col("n_train") >= MIN_MONTHS)
        .withColumn("held_out", row_number().over(series_window) > col("n_train"))
        .withColumn("known", when(~col("held_out"), col("observed_mean")))
        .withColumn("value", impute_mean("known", SERIES_KEY))
        .withColumn("year_before", lag("value", HORIZON).over(series_window))
    )
    forecasts = forecast_series(split_series.filter(~col("held_out")))
    actual = col("observed_mean")
    is_covered = actual.between(col("lower_bound"), col("upper_bound"))
    return (
        split_series.filter("held_out")
        .join(forecasts, _MONTH_KEY)
        .groupBy(*SERIES_KEY, "n_train")
        .agg(
            count(actual).cast("int").alias("n_test"),
            snap_to_zero(avg(F.abs(actual - col("year_before")))).alias("naive_mae"),
            snap_to_zero(avg(F.abs(actual - col("forecast")))).alias("model_mae"),
            F.sum(is_covered.cast("int")).cast("int").alias("n_covered"),
        )
    )


def detect_breaches(
    forecasts: DataFrame, new_facts: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare ``new_facts`` with the prediction intervals and assign each month a ``verdict``."""
    actuals = aggregate_indicators(
        new_facts.withColumn("month_start", month_start()),
        ["distributor", "month_start"],
        lambda value: {"n_rows": count("*"), "actual": avg(value)},
    )
    actual = col("actual")
    verdict = (
        when(col("status") == "failed", "no_forecast")
        .when(actual.isNull(), "no_data")
        .when(actual > col("upper_bound") + tolerance, "worse")
        .when(actual < col("lower_bound") - tolerance, "better")
        .otherwise("expected")
    )
    return (
        forecasts.filter(col("status") != "too_short")
        .join(actuals, _MONTH_KEY, "left")
        .fillna({"n_rows": 0})
        .select(
            *_MONTH_KEY, "n_rows", "actual", *INTERVAL_COLUMNS, verdict.alias("verdict")
        )
    )
