"""Automatic SARIMA order selection for each series.

Following Hyndman and Khandakar (2008), differencing is chosen first, since information criteria
are not comparable across differencing orders. The AR and MA terms are then selected by AICc.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from voltledger.forecasting.forecasts import forecast_models, pack_histories
from voltledger.forecasting.models import DIFFERENCES, TERMS, corrected_aic, fit_models
from voltledger.forecasting.sarima import PERIOD, stable_minimum
from voltledger.limits import get_max_parallelism
from voltledger.operators.ordering import deduplicate_keep_last
from voltledger.schema import SERIES_KEY

# Minimum observations needed to estimate a term, in addition to its lag.
_MIN_POINTS_PER_TERM = 6
# Shorter series cannot give a meaningful variance estimate.
_MIN_MONTHS = 3


def choose_differencing(series: DataFrame) -> DataFrame:
    """Choose each series' minimum-variance differencing that leaves at least 12 observations."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")

    def lag_value(months: int) -> Column:
        return lag("value", months).over(series_window)

    value = col("value")
    differenced_by_order = {
        (0, 0): value - avg(value).over(Window.partitionBy(*SERIES_KEY)),
        (1, 0): value - lag_value(1),
        (0, 1): value - lag_value(PERIOD),
        (1, 1): value - lag_value(1) - lag_value(PERIOD) + lag_value(PERIOD + 1),
    }
    candidates = []
    for index, (d, seasonal_d) in enumerate(differenced_by_order):
        differenced = col("remainders")[index]
        has_enough_points = count(differenced) >= (PERIOD if d or seasonal_d else 0)
        candidate = struct(
            F.round(avg(differenced * differenced), 12).alias("variance"),
            lit(d).alias("d"),
            lit(seasonal_d).alias("seasonal_d"),
        )
        candidates.append(when(has_enough_points, candidate))
    return (
        series.withColumn("remainders", array(*differenced_by_order.values()))
        .groupBy(*SERIES_KEY)
        .agg(least(*candidates).alias("best"))
        .select(*SERIES_KEY, *[f"best.{name}" for name in DIFFERENCES])
    )


def select_models(series: DataFrame) -> DataFrame:
    """Grid-search the terms each series has enough data for and keep the lowest-AICc model.

    Fits with a coefficient of magnitude 1 or more are excluded because their forecasts diverge.
    The model with no terms always qualifies, so every series gets a model.
    """
    order_grid = [
        struct(*[lit(order).alias(term) for term, order in zip(TERMS, orders)])
        for orders in product((0, 1), repeat=len(TERMS))
    ]
    n_terms = sum(col(term) for term in TERMS)
    n_points = col("n_months") - col("d") - PERIOD * col("seasonal_d")
    min_points = _MIN_POINTS_PER_TERM * n_terms + PERIOD * greatest(
        "seasonal_p", "seasonal_q"
    )
    candidates = (
        pack_histories(series)
        .join(choose_differencing(series), list(SERIES_KEY))
        .select("*", inline(array(*order_grid)))
        .filter(n_points >= min_points)
        .repartition(get_max_parallelism(series.sparkSession), *SERIES_KEY, *TERMS)
    )
    stable_models = fit_models(candidates, stable_minimum).filter("converged")
    scored_models = stable_models.withColumn("aicc", corrected_aic())
    order_by = [-F.round("aicc", 6), -n_terms, *TERMS]
    return deduplicate_keep_last(
        scored_models, SERIES_KEY, order_by, n_candidates=count("*")
    )


def forecast_with_selected_orders(series: DataFrame) -> DataFrame:
    """Return each series' selected model orders and the resulting forecast."""
    order_cols = ["p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q"]
    metadata_cols = [*SERIES_KEY, *order_cols, "aicc", "n_candidates"]
    return forecast_models(select_models(series), metadata_cols, min_months=_MIN_MONTHS)
