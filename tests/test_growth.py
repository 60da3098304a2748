"""Scalability tests for sorts, shuffles and per-task data volume as input size grows."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    counted_rows,
    make_timestamp,
    make_fact,
    make_extract_df,
    history,
    get_physical_plan,
    make_reading,
    collect_sorted_rows,
    staged,
)
from voltledger.operators import runs
from voltledger.operators.audits import find_conflicting_readings
from voltledger.operators.cleaning import clean_readings
from voltledger.operators.identity import set_identity_history
from voltledger.operators.lookup import Lookup
from voltledger.operators.percentiles import record_percentiles
from voltledger.operators.pivoting import standardize
from voltledger.operators.precedence import merge_feeds, newest_of
from voltledger.operators.restatements import selections_as_of
from voltledger.operators.revisions import build_revision_history
from voltledger.scratch import materialize
from voltledger.session import session_settings
from voltledger.storage.table import Table


@pytest.fixture
def hundred_rows_per_task(spark):
    with session_settings(spark, {"spark.voltledger.rowsPerTask": "100"}):
        yield


@pytest.fixture
def readings_in_splits(spark, tmp_path):
    """Yield 400 cleaned readings from one file. Any task that reads more than 200 fails."""
    rows = [make_reading(n, f"ALFA;1;{n};Set {n};2020;1;DEC;{n}") for n in range(400)]
    path = tmp_path / "readings.parquet"
    pq.write_table(make_arrow_table("raw_readings", rows), path, row_group_size=20)

    def check_partition_size(batches):
        partition_batches = list(batches)
        assert sum(map(len, partition_batches)) <= 200
        yield from partition_batches

    raw_df = spark.read.parquet(str(path))
    conf = {"spark.voltledger.maxSortedSplitBytes": str(path.stat().st_size // 5)}
    with session_settings(spark, conf):
        yield clean_readings(raw_df.mapInArrow(check_partition_size, raw_df.schema))


def get_plan_operators(df, capsys) -> list[str]:
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df, capsys), re.MULTILINE)


def test_merge_does_not_sort_stored_rows_before_shuffle(spark, capsys):
    stored_df = make_extract_df(
        spark, "set_months", [make_fact(month=month) for month in (-1, 1, 2, 65)]
    )
    updates = [staged(n, on_day=n, month=65, dec=float(n)) for n in (3, 4)]
    merged_df = newest_of(stored_df, make_extract_df(spark, "staged_months", updates))
    operators = get_plan_operators(merged_df, capsys)
    assert operators[operators.index("Union") + 1] == "Exchange"
    assert collect_sorted_rows(merged_df, "ref_month", "ind_dec") == [
        (-1, 1),
        (1, 1),
        (2, 1),
        (65, 4),
    ]


def test_selections_sharing_a_snapshot_do_not_fan_out_before_join(
    spark, monkeypatch, either_size
):
    stored_df = make_extract_df(
        spark, "set_months", [make_fact(month=month) for month in (-1, 1, 63, 65)]
    )
    updates = [staged(n, on_day=100 * n, month=63, dec=1.0 + 4 * n) for n in (1, 2)]
    versions_df = build_revision_history(
        stored_df, make_extract_df(spark, "staged_months", updates)
    )
    selections = [
        {"selection_id": n, "selected_at": make_timestamp(n), "distributor": "ALFA"}
        for n in range(300)
    ]
    join_input_counts = []
    original_join_to = Lookup.join_to

    def spy_join_to(lookup, df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_join_to(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "join_to", spy_join_to)
    result_df = selections_as_of(
        make_extract_df(spark, "selections", selections), versions_df
    )
    expected = [(n, 1 + n // 100, 3) for n in range(300)]
    assert (
        collect_sorted_rows(result_df, "selection_id", "mean_value", "final_mean")
        == expected
    )
    assert max(join_input_counts) <= len(selections) + len(updates)


@pytest.mark.parametrize("n_sets", [20, 60])
def test_run_detection_partition_count_scales_with_history_size(
    spark, monkeypatch, hundred_rows_per_task, n_sets
):
    partition_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(runs, "materialize", spy_materialize)
    rows = [row for n in range(n_sets) for row in history([1] * 20, set_id=str(n))]
    identity_history_df = set_identity_history(
        make_extract_df(spark, "set_months", rows)
    )
    assert (
        collect_sorted_rows(identity_history_df, "spell_no", "n_rows")
        == [(1, 20)] * n_sets
    )
    assert partition_counts == [len(rows) // 100]


def test_feeds_are_merged_in_a_single_sort(spark, capsys):
    rows = [
        staged(1, feed="api", dec=2.0),
        staged(2, tax_id="999"),
        staged(3, month=65),
    ]
    merged_df = merge_feeds(make_extract_df(spark, "staged_months", rows))
    assert get_plan_operators(merged_df, capsys).count("Sort") == 1
    assert collect_sorted_rows(merged_df, "ref_month", "feed", "ind_dec") == [
        (1, "api", 2),
        (65, "csv", 1),
    ]


def test_standardize_sorts_readings_in_bounded_splits(readings_in_splits):
    wide_df = standardize(readings_in_splits)
    assert collect_sorted_rows(wide_df, "ind_dec", "set_name") == [
        (n, f"Set {n}") for n in range(400)
    ]


@pytest.mark.parametrize("n_readings", [400, 1200])
def test_conflict_detection_partition_count_scales_with_input_size(
    spark, hundred_rows_per_task, n_readings
):
    rows = [
        make_reading(n, f"ALFA;1;{n // 2};Set;2020;1;DEC;{n % 2}")
        for n in range(n_readings)
    ]
    conflicts_df = find_conflicting_readings(
        clean_readings(make_extract_df(spark, "raw_readings", rows))
    )
    assert collect_sorted_rows(conflicts_df, "latest_value", "mean_value") == [
        (1, 0.5)
    ] * (n_readings // 2)
    assert conflicts_df.rdd.getNumPartitions() == n_readings // 100


def test_percentiles_over_broadcast_limit_shuffle_only_rare_values(spark):
    values = [1.0, 2.0, 3.0] * 1000 + [float(n) for n in range(4, 104)]
    facts_df = make_extract_df(
        spark,
        "set_months",
        [make_fact(str(n), dec=dec) for n, dec in enumerate(values)],
    )
    conf = {"spark.voltledger.maxBroadcastBytes": "2000"}
    with session_settings(spark, conf), counted_rows(spark) as counts:
        actual = collect_sorted_rows(record_percentiles(facts_df), "value", "pct_below")
    values.sort()
    assert actual == [
        (value, 100.0 * values.index(value) / len(values)) for value in values
    ]
    assert counts["shuffled"] < len(values) / 3


@pytest.mark.parametrize("broadcast_bytes", [2**20, 900, 1, -1])
def test_edge_case_percentiles_are_independent_of_broadcast_limit(
    spark, broadcast_bytes
):
    values = [None, -1.0, -0.0, 0.0, 2.0, 2.0, 2.0, 3.0, float("inf"), float("nan")]
    rows = [
        *[make_fact(None, dec=value) for value in values],
        make_fact(distributor=None),
    ]
    with session_settings(
        spark, {"spark.voltledger.maxBroadcastBytes": str(broadcast_bytes)}
    ):
        percentiles_df = record_percentiles(make_extract_df(spark, "set_months", rows))
        assert record_percentiles(make_extract_df(spark, "set_months", [])).isEmpty()
    assert collect_sorted_rows(
        percentiles_df, "distributor", "indicator", "set_id", "pct_below"
    ) == [
        ("ALFA", "DEC", None, pct_below)
        for pct_below in (10, 20, 20, 40, 40, 40, 70, 80, 90)
    ]
