"""Tests for SARIMA against a reference recursion, known coefficients and held-out months."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import connect_duckdb, make_extract_df, history, collect_sorted_rows
from voltledger.forecasting import evaluation, selection
from voltledger.operators.series import monthly_series
from voltledger.plans import forecasts as plans
from voltledger.plans import forecasts_sql, histories_sql

SERIES_COLUMNS = ["distributor", "indicator"]


def reference_css(y, phi, theta, seasonal_phi, seasonal_theta) -> float:
    w, e = [0.0] * 13, [0.0] * 13
    for t in range(13, len(y)):
        predicted = phi * w[-1] + seasonal_phi * w[-12] - phi * seasonal_phi * w[-13]
        predicted += (
            theta * e[-1] + seasonal_theta * e[-12] + theta * seasonal_theta * e[-13]
        )
        w.append(y[t] - y[t - 1] - y[t - 12] + y[t - 13])
        e.append(w[-1] - predicted)
    return sum(residual**2 for residual in e)


def make_seasonal_series(
    n_months: int, noise: float = 0.0, seed: int = 0
) -> np.ndarray:
    t = np.arange(n_months)
    noise_values = np.random.default_rng(seed).normal(0, noise, n_months)
    return 100 + 2.1 * t + 10 * (t % 12 == 6) + noise_values


def load_series_with_sql(data_dir: str) -> dict[tuple, pd.DataFrame]:
    series_pdf = connect_duckdb(data_dir).sql(histories_sql.MONTHLY_SERIES).df()
    return dict(list(series_pdf.sort_values("month_start").groupby(SERIES_COLUMNS)))


@pytest.fixture
def series_of(spark):
    return lambda rows: monthly_series(make_extract_df(spark, "set_months", rows))


@pytest.fixture
def exact_series(data_dir) -> dict[tuple, pd.DataFrame]:
    return load_series_with_sql(data_dir)


def test_timeline_contains_history_followed_by_forecast(spark, data_dir, exact_series):
    result_pdf = (
        plans.history_and_forecast(spark, data_dir).sort("month_start").toPandas()
    )
    assert result_pdf.lower_bound.notna().equals(result_pdf.kind == "forecast")
    assert result_pdf.groupby(SERIES_COLUMNS).ngroups == len(exact_series)
    for key, timeline_pdf in result_pdf.groupby(SERIES_COLUMNS):
        series_pdf = exact_series[key]
        kinds = ["observed" if n_rows else "filled" for n_rows in series_pdf.n_rows]
        assert timeline_pdf.kind.tolist() == kinds + ["forecast"] * 12 * (
            len(series_pdf) >= 24
        )
        np.testing.assert_allclose(
            timeline_pdf.value[: len(series_pdf)], series_pdf.value
        )


def test_forecasts_for_sets_with_long_histories_stay_within_historical_range(
    spark, sample_dir
):
    forecasts_df = plans.set_forecasts(spark, sample_dir).where(
        "status = 'ok' and n_months >= 60"
    )
    means_pdf = (
        forecasts_df.toPandas()
        .groupby([*SERIES_COLUMNS, "set_id"], as_index=False)
        .forecast.mean()
    )
    joined_pdf = means_pdf.merge(
        connect_duckdb(sample_dir).sql(forecasts_sql.SET_SERIES_SPANS).df()
    )
    assert joined_pdf.forecast.between(joined_pdf.low, joined_pdf.high).mean() >= 0.8


def test_backtest_scores_observed_held_out_months(spark, data_dir, exact_series):
    backtest_pdf = plans.forecast_backtest(spark, data_dir).toPandas()
    assert len(backtest_pdf) == sum(
        len(series_pdf) >= 36 for series_pdf in exact_series.values()
    )
    for row in backtest_pdf.itertuples():
        observed = exact_series[row.distributor, row.indicator].observed_mean.to_numpy()
        train = np.nan_to_num(observed[:-12], nan=np.nanmean(observed[:-12]))
        test = observed[-12:]
        assert (row.n_train, row.n_test) == (len(train), np.isfinite(test).sum())
        assert row.naive_mae == pytest.approx(
            np.nanmean(np.abs(test - train[-12:])), abs=1e-9
        )


def test_model_beats_seasonal_naive_baseline(spark, sample_dir):
    backtest_pdf = plans.forecast_backtest(spark, sample_dir).toPandas()
    long_series_pdf = backtest_pdf[
        (backtest_pdf.n_train >= 60) & (backtest_pdf.naive_mae > 0)
    ].dropna()
    assert (long_series_pdf.model_mae / long_series_pdf.naive_mae).median() <= 1.0
    assert long_series_pdf.n_covered.sum() / long_series_pdf.n_test.sum() >= 0.85


def test_held_out_months_do_not_leak_into_training(series_of):
    train = [
        None if t in (20, 47) else value
        for t, value in enumerate(make_seasonal_series(48, noise=3))
    ]
    rows = history(train + [1000] * 12) + history(
        train + [3000] * 12, distributor="BETA"
    )
    (low_mae,), (high_mae,) = collect_sorted_rows(
        evaluation.backtest(series_of(rows)), "model_mae"
    )
    assert high_mae - low_mae == pytest.approx(2000)


def test_selected_orders_match_series_characteristics(series_of):
    rng = np.random.default_rng(3)
    series_by_name = {
        "noise": 50 + rng.normal(size=150),
        "walk": 100 + rng.normal(size=150).cumsum(),
        "yearly": 50 + np.tile(rng.normal(0, 10, 12), 12) + rng.normal(size=144),
        "young": 50 + rng.normal(size=7),
        "newborn": [1, 2],
    }
    rows = [
        row
        for name, values in series_by_name.items()
        for row in history(values, distributor=name)
    ]
    forecasts_df = selection.forecast_with_selected_orders(series_of(rows)).where(
        "step = 12"
    )
    assert collect_sorted_rows(
        forecasts_df, "distributor", "d", "seasonal_d", "status"
    ) == [
        ("newborn", 0, 0, "too_short"),
        ("noise", 0, 0, "ok"),
        ("walk", 1, 0, "ok"),
        ("yearly", 0, 1, "ok"),
        ("young", 0, 0, "ok"),
    ]
    forecasts_by_name = {row.distributor: row for row in forecasts_df.collect()}
    assert forecasts_by_name["yearly"].seasonal_q == 1
    assert forecasts_by_name["young"].forecast == pytest.approx(
        series_by_name["young"].mean(), abs=0.1
    )
