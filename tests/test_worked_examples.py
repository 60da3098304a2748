"""Tests for queries on small datasets, with hand-calculated expected results."""

from datetime import date

import pytest

from tests.support import (
    CSV_HEADER,
    make_timestamp,
    make_fact,
    history,
    make_reading,
    collect_sorted_rows,
    staged,
    write_extracts,
)
from voltledger.plans.catalog import discover_queries

# ALFA's two sets tie in 2018, set 1 is renamed during 2019, and there is no data for 2021.
FACTS = [
    make_fact("1", 2018, 1, 4.0, set_name="Old"),
    make_fact("1", 2019, 1, 6.0, set_name="Old"),
    make_fact("1", 2019, 2, 2.0, set_name="New"),
    make_fact("1", 2020, 1, 3.0, set_name="New"),
    make_fact("1", 2022, 1, 1.0, set_name="New"),
    make_fact("2", 2018, 1, 4.0),
    make_fact("2", 2019, 1, 1.0),
    make_fact("2", 2020, 1, 5.0),
    make_fact("2", 2022, 1, 0.0),
    make_fact("3", 2019, 1, 3.0, distributor="BETA"),
    make_fact("3", 2020, 1, 5.0, distributor="BETA"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        name: str, *columns: str, where: str = "true", **extracts
    ) -> list[tuple]:
        data_dir = write_extracts(tmp_path, {"set_months": FACTS} | extracts)
        rows = collect_sorted_rows(
            discover_queries()[name](spark, data_dir).filter(where), *columns
        )
        return [
            tuple(round(x, 3) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_query


def readings(*lines: str) -> list[dict]:
    return [make_reading(reading_id, line) for reading_id, line in enumerate(lines)]


def make_selection(
    selection_id: int, distributor="ALFA", code=None, year=None, on_day=0
) -> dict:
    filters = {"distributor": distributor, "indicator_code": code, "ref_year": year}
    return {
        "selection_id": selection_id,
        "selected_at": make_timestamp(on_day),
        **filters,
    }


def test_annual_trend_change_is_null_after_missing_year(run):
    actual = [row[2:] for row in run("annual_trend", where="distributor = 'ALFA'")]
    assert actual == [(2018, 4, None), (2019, 3, -1), (2020, 4, 1), (2022, 0.5, None)]


def test_rollup_weights_by_row_and_counts_renamed_set_once(run):
    assert [
        row[1:] for row in run("kpi_rollup", where="nvl(ref_year, 2019) = 2019")
    ] == [
        ("distributor", "ALFA", None, 9, 2, 2.889, 6, 1),
        ("distributor", "BETA", None, 2, 1, 4, 5, 3),
        ("distributor_year", "ALFA", 2019, 3, 2, 3, 6, 1),
        ("distributor_year", "BETA", 2019, 1, 1, 3, 3, 3),
        ("total", None, None, 11, 3, 3.091, 6, 1),
        ("year", None, 2019, 4, 3, 3, 6, 1),
    ]


def test_restoration_times_exclude_partially_reported_rows(run):
    dec_fec_pairs = [(6.0, 2.0), (4.0, 3.0), (9.0, 0.0), (0.0, 1.0), (0.0, 0.0)]
    rows = [
        make_fact(month=month, dec=dec, ind_fec=fec)
        for month, (dec, fec) in enumerate(dec_fec_pairs)
    ]
    actual = run("restoration_times", set_months=[*rows, make_fact(year=2021)])
    assert actual == [("ALFA", 2020, 2, 2, 2), ("ALFA", 2021, 0, 1, None)]


def test_consumer_counts_are_forward_filled_for_at_most_one_year(run):
    count_rows = [
        (" 1", 2018, 2, 7),
        ("1", 2018, 2, 100),
        ("1", 2019, 2, 300),
        ("1", 2020, 1, -1),
    ]
    count_rows += [("2", 2018, 1, 50), ("2", 2018, 13, 50), (None, 2019, 1, 50)]
    field_names = ("count_id", "set_id", "ref_year", "ref_month", "n_consumers")
    counts = [
        dict(zip(field_names, (count_id, *row)))
        for count_id, row in enumerate(count_rows)
    ]
    columns = ("ref_year", "n_weighted", "weighted_mean")
    predicate = "distributor = 'ALFA' AND indicator = 'DEC'"
    actual = run(
        "consumer_weighted_history", *columns, where=predicate, consumer_counts=counts
    )
    assert actual == [(2018, 1, 4), (2019, 2, 3), (2020, 1, 3), (2022, 0, None)]


def test_reading_counts_as_resent_only_in_later_files(run):
    def make_file(name: str, *months: int) -> dict:
        lines = [f"A;1;1;N;2020;{month};DEC;{len(months)}" for month in months]
        return {
            "file_name": name,
            "file_bytes": "\n".join([CSV_HEADER, *lines]).encode(),
        }

    files = [
        make_file("b.csv", 2, 3),
        make_file("a.csv", 1, 1, 2),
        make_file("c.csv", 3),
    ]
    actual = run("resent_figures", inbox_files=files)
    assert actual == [("a.csv", 2, 0), ("b.csv", 2, 1), ("c.csv", 1, 1)]


SELECTION_ROWS = [
    make_selection(1),
    make_selection(1),
    make_selection(2, year=2021),
    make_selection(3, code="FEC"),
]


def test_selection_kpis_apply_defaults_and_report_failure_status(run):
    assert run(
        "selection_kpis", selections=[*SELECTION_ROWS, make_selection(4, "alfa")]
    ) == [
        (1, "ALFA", "DEC", 2022, "ok", 2, 0.5, 1, 1),
        (2, "ALFA", "DEC", 2021, "no_year", None, None, None, None),
        (3, "ALFA", "FEC", 2022, "unavailable_indicator", None, None, None, None),
        (4, "alfa", None, None, "unknown_distributor", None, None, None, None),
    ]


def test_selections_as_of_include_updates_at_or_before_selection_time(run):
    updates = [staged(1, 5, year=2022, dec=1e17), staged(2, 7, year=2022, dec=3.0)]
    updates.append(staged(3, 9, year=2023, dec=8.0))
    selections = [make_selection(on_day, on_day=on_day) for on_day in (4, 5, 7, 9)]
    actual = run("selections_as_of", selections=selections, staged_months=updates)
    assert [(row[0], *row[3:]) for row in actual] == [
        (4, 2022, "ok", 2, 0.5, 1, 1, 1.5),
        (5, 2022, "ok", 2, 5e16, 1e17, 1e17, 1.5),
        (7, 2022, "ok", 2, 1.5, 3, 3, 1.5),
        (9, 2023, "ok", 1, 8, 8, 8, 8),
    ]


def test_extreme_set_history_spans_renames_and_breaks_ties_by_lowest_id(run):
    predicate = (
        "distributor = 'ALFA' AND chosen_year < 2020 AND history_year IN (2019, 2022)"
    )
    columns = ("chosen_year", "side", "set_name", "history_year", "mean_value")
    assert run("extreme_set_history", *columns, where=predicate) == [
        (2018, "best", "Old", 2019, 4),
        (2018, "best", "Old", 2022, 1),
        (2018, "worst", "Old", 2019, 4),
        (2018, "worst", "Old", 2022, 1),
        (2019, "best", "Set 2", 2019, 1),
        (2019, "best", "Set 2", 2022, 0),
        (2019, "worst", "Old", 2019, 4),
        (2019, "worst", "Old", 2022, 1),
    ]


def test_streak_ends_on_missing_year_but_not_on_rename(run):
    actual = run(
        "chronic_worst_sets", "set_id", "first_year", "last_year", "n_years", "top_rank"
    )
    assert actual == [("1", 2018, 2020, 3, 1), ("2", 2018, 2020, 3, 1)]


def test_tied_sets_share_percentile_but_not_national_rank(run):
    actual = run(
        "national_set_ranking",
        "rank_no",
        "set_id",
        "pct_below",
        where="ref_year = 2020",
    )
    assert actual == [(1, "2", 33.333), (2, "3", 33.333), (3, "1", 0)]


def test_rank_movement_tracks_set_across_renames(run):
    columns = ("ref_year", "mean_value", "rank_no", "prior_rank", "places_worse")
    assert run("set_rank_movement", *columns, where="set_id = '1'") == [
        (2018, 4, 1, None, None),
        (2019, 4, 1, 1, 0),
        (2020, 3, 2, 1, -1),
        (2022, 1, 1, None, None),
    ]


def test_distributor_ranking_breaks_ties_by_name(run):
    assert run(
        "distributor_league", "ref_year", "rank_no", "distributor", "prior_rank"
    ) == [
        (2018, 1, "ALFA", None),
        (2019, 1, "ALFA", 1),
        (2019, 2, "BETA", None),
        (2020, 1, "BETA", 2),
        (2020, 2, "ALFA", 1),
        (2022, 1, "ALFA", None),
    ]


def test_widespread_anomaly_month_requires_two_sets_with_high_outliers(run):
    outliers = {"1": (11, 9), "2": (11, 9), "3": (11, 0), "4": (5, 9)}
    rows = [
        row
        for set_id, (month, value) in outliers.items()
        for row in history(
            [value if t == month else 1 for t in range(12)], set_id=set_id
        )
    ]
    [actual] = run("widespread_anomaly_months", set_months=rows)
    assert actual == ("ALFA", "DEC", 2010, 12, 4, 2, 50, 3.175)


def test_trailing_means_include_eleven_preceding_calendar_months(run):
    actual = run(
        "trailing_year_means",
        "month_start",
        "n_months",
        "dec_mean",
        where="set_id = '1'",
    )
    assert [row[1:] for row in actual] == [(1, 4), (1, 6), (2, 4), (2, 2.5), (1, 1)]


def test_trends_are_annualized_across_gaps_and_require_24_rows(run):
    increasing_rows = history([None if t == 12 else t / 4 for t in range(25)])
    rows = (
        increasing_rows
        + history([0.1] * 24, set_id="2")
        + history(range(23), set_id="3")
    )
    actual = [row[2:] for row in run("set_trends", set_months=rows)]
    assert actual == [("1", 24, 3, 3), ("2", 24, 0.1, 0)]


def test_identity_history_starts_new_version_on_rename_but_not_on_gap(run):
    assert run("set_identity_history", where="set_id = '1'") == [
        ("1", 1, "ALFA", "111", "Old", date(2018, 1, 1), date(2019, 1, 1), 2),
        ("1", 2, "ALFA", "111", "New", date(2019, 2, 1), date(2022, 1, 1), 3),
    ]


def test_kpi_driver_effects_sum_to_change_in_mean(run):
    prior_rows = [make_fact("stays", 2019, dec=2.0), make_fact("leaves", 2019, dec=8.0)]
    current_rows = [make_fact("stays", month=month, dec=3.0) for month in (1, 2, 3)] + [
        make_fact("joins", dec=1.0)
    ]
    assert [
        row[2:]
        for row in run("kpi_change_drivers", set_months=prior_rows + current_rows)
    ] == [
        (2020, "joins", 0.25, 0, 1, None, 0, -1),
        (2020, "leaves", 0, 0.5, None, 8, 0, -1.5),
        (2020, "stays", 0.75, 0.5, 3, 2, 0.75, -0.75),
    ]


def test_copy_detection_requires_six_consecutive_months_of_non_constant_values(run):
    series_by_set = {
        "a": [1, 1, 1, 1, 1, 1, 1, 2, 3],
        "b": [1, 1, 1, 1, 1, 1, 1, 2, 9],
        "c": [7, 7, 1, 1, 1, 1, 1, 2, 3],
        "flat": [1] * 9,
        "gap": [1, 1, 1, None, 1, 1, 1, 2, 3],
    }
    rows = [
        row
        for set_id, values in series_by_set.items()
        for row in history(values, set_id=set_id)
    ]
    columns = ("set_id", "other_set_id", "first_month", "n_months")
    assert run("copied_figures", *columns, set_months=rows) == [
        ("a", "b", date(2010, 1, 1), 8),
        ("a", "c", date(2010, 3, 1), 7),
        ("b", "c", date(2010, 3, 1), 6),
    ]
