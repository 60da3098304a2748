"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from tests.support import get_physical_plan
from voltledger.operators.cleaning import clean_readings
from voltledger.operators.percentiles import (
    estimate_indicator_quantiles,
    record_percentiles,
)
from voltledger.operators.pivoting import standardize
from voltledger.plans.catalog import discover_queries
from voltledger.sources.extracts import read_extract


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    return lambda name: get_physical_plan(
        discover_queries()[name](spark, sample_dir), capsys
    )


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("set_baselines", 0),
        ("trailing_year_means", 1),
        ("anomalies_against_past", 1),
        ("overview_report", 2),
        ("monthly_series", 2),
        ("seasonal_decomposition", 2),
    ],
)
def test_core_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name, n_shuffles):
    operators = parse_plan_operators(plan_of(name))
    assert operators.count("Exchange") == n_shuffles
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


def test_set_forecasts_use_one_shuffle(plan_of):
    assert parse_plan_operators(plan_of("set_forecasts")).count("Exchange") == 1


def test_clipped_baselines_use_one_python_udf_operator(plan_of):
    assert (
        parse_plan_operators(plan_of("clipped_baselines")).count("ArrowEvalPython") == 1
    )


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("worst_and_best_sets"))


def test_scan_prunes_unused_columns(plan_of):
    schema = "ReadSchema: struct<distributor:string,ref_year:int,ref_month:int>"
    assert schema in plan_of("forecast_eligibility")


def test_month_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(ref_month,12\)", plan_of("set_trends")
    )


@pytest.mark.parametrize(
    ("extract", "job", "n_scans"),
    [
        ("set_months", lambda facts_df, _: [estimate_indicator_quantiles(facts_df)], 1),
        ("set_months", lambda facts_df, _: [record_percentiles(facts_df)], 2),
        ("raw_readings", lambda raw_df, _: [standardize(clean_readings(raw_df))], 1),
    ],
)
def test_no_redundant_input_scans_across_jobs(
    spark, sample_dir, findings, extract, job, n_scans
):
    df = read_extract(spark, sample_dir, extract)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    for result_df in job(df.mapInArrow(count_rows, df.schema), findings):
        result_df.write.format("noop").mode("append").save()
    assert n_rows_read.value == n_scans * df.count()
