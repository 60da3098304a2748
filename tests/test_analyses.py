"""Tests for KPIs, rankings, anomalies and time series against hand-computed results."""

from datetime import date

import pytest

from tests.support import (
    make_timestamp,
    make_fact,
    make_extract_df,
    history,
    collect_sorted_rows,
    staged,
)
from voltledger.limits import MAX_GROUP_ROWS
from voltledger.operators import percentiles, revisions, series
from voltledger.operators.identity import distributor_lineage
from voltledger.operators.indicators import get_available_indicators


@pytest.fixture
def facts_of(spark):
    return lambda rows: make_extract_df(spark, "set_months", rows)


@pytest.fixture
def facts(facts_of):
    return facts_of(
        [
            make_fact("10", 2020, 1, 0.0, ind_fec=3.0, set_name="Centro API"),
            make_fact("10", 2020, 2, 4.0, set_name="Centro Novo"),
            make_fact("20", 2020, 1, 0.5, set_name="São José"),
            make_fact("20", 2020, 3, 0.0, set_name="São José"),
        ]
    )


def test_only_reported_indicators_are_available(facts):
    assert collect_sorted_rows(get_available_indicators(facts), "indicator") == [
        ("DEC",),
        ("FEC",),
    ]


def test_what_if_counts_strictly_lower_records_and_defaults_to_the_mean(spark, facts):
    selections = [
        {
            "selection_id": i,
            "selected_at": make_timestamp(0),
            "distributor": "ALFA",
            "what_if_value": value,
        }
        for i, value in enumerate([None, 0.5, 0.0, 99.0])
    ]
    percentiles_df = percentiles.what_if_percentiles(
        make_extract_df(spark, "selections", selections), facts
    )
    assert collect_sorted_rows(percentiles_df, "candidate", "pct_below") == [
        (0, 0),
        (0.5, 50),
        (1.125, 75),
        (99, 100),
    ]


def test_as_of_returns_point_in_time_values(spark, facts_of):
    rows = [
        staged(1, 10, dec=1.0),
        staged(2, 20, dec=5.0),
        staged(3, 20, set_id="2", dec=7.0),
    ]
    versions_df = revisions.build_revision_history(
        facts_of([make_fact()]), make_extract_df(spark, "staged_months", rows)
    )
    assert collect_sorted_rows(
        revisions.as_of(versions_df, make_timestamp(19)), "version_no", "ind_dec"
    ) == [(1, 1)]
    assert collect_sorted_rows(
        revisions.as_of(versions_df, make_timestamp(20)), "version_no", "ind_dec"
    ) == [(1, 7), (2, 5)]


def test_missing_months_are_imputed_with_mean_of_monthly_means(facts_of):
    rows = (
        history([1, 2, None, None, 6])
        + history([1], set_id="2")
        + [make_fact(month=13, dec=99.0)]
    )
    actual = collect_sorted_rows(
        series.monthly_series(facts_of(rows)), "month_start", "n_rows", "value"
    )
    assert [row[1:] for row in actual] == [
        (2, 1.0),
        (1, 2.0),
        (0, 3.0),
        (0, 3.0),
        (1, 6.0),
    ]


def test_forecast_eligibility_uses_month_span_not_observation_count(facts_of):
    rows = history([1, *[None] * 22, 1]) + history(
        [1, *[None] * 21, 1], distributor="BETA"
    )
    eligibility_df = series.forecast_eligibility(facts_of(rows))
    assert collect_sorted_rows(
        eligibility_df, "n_months", "n_observed", "eligible"
    ) == [(23, 2, False), (24, 2, True)]


def test_linear_trend_with_yearly_seasonality_has_zero_remainder(facts_of):
    facts_df = facts_of(history(100 + 2 * t + 12 * (t % 12 == 6) for t in range(30)))
    decomposed_df = series.seasonal_decomposition(series.monthly_series(facts_df))
    rows = decomposed_df.sort("month_start").collect()
    assert [row.remainder for row in rows] == [None] * 6 + [0.0] * 18 + [None] * 6
    assert [row.seasonal for row in rows[:12]] == pytest.approx(
        [-1] * 6 + [11] + [-1] * 5
    )


def test_lineage_does_not_match_tax_ids_to_set_ids(facts_of):
    identifiers = [
        ("C", "t1", "s1"),
        ("B", "t1", "s2"),
        ("A", "t2", "s2"),
        ("D", "s1", "t2"),
    ]
    rows = [
        make_fact(set_id, distributor=name, tax_id=tax_id)
        for name, tax_id, set_id in identifiers
    ]
    assert collect_sorted_rows(distributor_lineage(facts_of(rows))) == [
        *((name, "A", 3, 2) for name in "ABC"),
        ("D", "D", 1, 1),
    ]
