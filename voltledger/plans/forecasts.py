"""Queries for seasonal forecasting, model fitting and forecast evaluation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from voltledger.forecasting import evaluation, forecasts, selection
from voltledger.operators import series
from voltledger.operators.precedence import get_latest_deliveries, newest_of
from voltledger.plans.histories import monthly_series
from voltledger.plans.workspace import Workspace
from voltledger.scratch import materialize
from voltledger.sources.extracts import read_extract
from voltledger.storage.table import store

# SARIMA coefficients that suit most outage series: strong smoothing of both level and seasonality.
TYPICAL_COEFFICIENTS = {
    "phi": 0.3,
    "theta": -0.8,
    "seasonal_phi": 0.1,
    "seasonal_theta": -0.7,
}


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's month range, observed month count and forecast eligibility.

    Eligibility only requires a 24-month range, so a low ``n_observed`` means that the forecast
    relies on imputed months.
    """
    return series.forecast_eligibility(read_extract(spark, data_dir, "set_months"))


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months of each distributor's series, with 95% prediction intervals.

    A series that is too short or cannot be fitted gets a ``status`` instead of forecast values.
    """
    return forecasts.forecast_series(monthly_series(spark, data_dir))


def history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's historical series followed by its forecast and prediction interval.

    This provides all the data for a forecast chart in a single table.
    """
    history = materialize(monthly_series(spark, data_dir))
    return forecasts.history_and_forecast(history, forecasts.forecast_series(history))


def set_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months of each set's series, with 95% prediction intervals.

    Maintenance is planned per set, so the distributor-level mean is too coarse.
    """
    return forecasts.forecast_sets(read_extract(spark, data_dir, "set_months"))


def forecast_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to each series of at least 24 months and store its four coefficients.

    Comparing ``css`` with ``css_zero`` shows how much the coefficients explain. Fits that did not
    converge are flagged in the stored table and recorded as ``unconverged_fits``.
    """
    workspace = Workspace(spark, data_dir)
    models = store(
        forecasts.model_table(monthly_series(spark, data_dir)), workspace.path("models")
    )
    workspace.findings.record("unconverged_fits", models.filter("not converged"))
    return models.drop("converged")


def forecast_with_given_model(
    spark: SparkSession,
    data_dir: str,
    coefficients: Mapping[str, float] = TYPICAL_COEFFICIENTS,
) -> DataFrame:
    """Forecast the next twelve months using the supplied coefficients.

    No model is fitted, so the results can be reproduced by hand.
    """
    return forecasts.forecast_with_coefficients(
        monthly_series(spark, data_dir), coefficients
    )


def renewed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the forecasts forward with the latest deliveries, using models fitted on earlier data.

    Coefficients change slowly, so a new month does not require refitting. ``status`` flags the
    series that do need a new fit.
    """
    latest_deliveries = get_latest_deliveries(
        read_extract(spark, data_dir, "staged_months")
    )
    current_facts = newest_of(
        read_extract(spark, data_dir, "set_months"), latest_deliveries
    )
    models = forecast_model_fit(spark, data_dir)
    return forecasts.renew_forecasts(series.monthly_series(current_facts), models)


def forecast_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model orders for each series and return them with the resulting forecast.

    Series that are non-seasonal or too short for the standard model use a simpler one.
    """
    return selection.forecast_with_selected_orders(monthly_series(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error on the held-out final year with a seasonal naive baseline.

    ``n_covered`` indicates whether the prediction intervals are well calibrated.
    """
    return evaluation.backtest(monthly_series(spark, data_dir))


def forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each forecast month's prediction interval against the actuals delivered since.

    An actual above the upper bound is worse than trend and seasonality can explain.
    """
    latest_deliveries = get_latest_deliveries(
        read_extract(spark, data_dir, "staged_months")
    )
    return evaluation.detect_breaches(
        monthly_forecast(spark, data_dir), latest_deliveries
    )
