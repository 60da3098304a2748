"""Tests for cleaning, pivoting, merging and validation, with hand-calculated expected results."""

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    make_fact,
    make_extract_df,
    make_reading,
    collect_sorted_rows,
    staged,
)
from voltledger.operators import audits, pivoting
from voltledger.operators.cleaning import clean_readings, find_rejected_readings
from voltledger.operators.precedence import merge_staged_sources
from voltledger.operators.quality import (
    ValidationRules,
    SchemaMismatchError,
    check_schema,
    find_failure_cases,
)

CSV_LINES = [
    "ALFA;111;10;Centro;2020;1;DEC;1,5",
    "ALFA;111;10;Centro;2020;1;DEC;2,5",
    "ALFA;111;10;Centro;2020;1;FEC;1,0",
    "ALFA;111;10; Centro Novo ;2020;2;DEC;4,0",
    "ALFA;111;20;São José;2020;1;DEC;,5",
    "ALFA;111;20;São José;2020;2;DEC;1.234,56",
    "ALFA;?;30;Sem Registro;2020;1;DEC;9,0",
    "ALFA;111;20;São José;2020;3;XYZ;7,0",
]


def make_raw_readings_df(spark, csv_lines, api_lines=()):
    lines_with_feed = [
        *((line, "csv") for line in csv_lines),
        *((line, "api") for line in api_lines),
    ]
    return make_extract_df(
        spark,
        "raw_readings",
        [make_reading(i, *item) for i, item in enumerate(lines_with_feed)],
    )


@pytest.fixture
def raw(spark):
    return make_raw_readings_df(
        spark, CSV_LINES, ["ALFA;111;10;Centro API;2020;1;FEC;3,0"]
    )


def test_averages_duplicates_and_applies_latest_name_to_all_months(raw):
    wide_df = pivoting.standardize(clean_readings(raw)).filter("feed = 'csv'")
    assert collect_sorted_rows(
        wide_df, "set_id", "ref_month", "set_name", "ind_dec", "ind_fec"
    ) == [
        ("10", 1, "Centro Novo", 2.0, 1.0),
        ("10", 2, "Centro Novo", 4.0, 0.0),
        ("20", 1, "São José", 0.5, 0.0),
        ("20", 3, "São José", 0.0, 0.0),
    ]


def test_zero_fill_can_be_disabled(raw):
    wide_df = pivoting.standardize(clean_readings(raw), fill=None).filter(
        "feed = 'api'"
    )
    assert collect_sorted_rows(wide_df, "ind_dec", "ind_fec") == [(None, 3.0)]


def test_set_missing_from_name_lookup_gets_default_label(raw):
    cleaned_df = clean_readings(raw)
    names_df = pivoting.get_latest_set_names(cleaned_df).filter("set_id = '10'")
    joined_df = pivoting.join_set_names(
        pivoting.pivot_indicators(cleaned_df), names_df
    ).filter("set_id = '20'")
    assert collect_sorted_rows(joined_df, "set_name") == [("Não identificado",)] * 2


def test_treats_missing_raw_columns_as_null(spark):
    raw_df = spark.createDataFrame(
        [("ALFA", 1.5)], "SigAgente string, VlrIndiceEnviado double"
    )
    assert clean_readings(raw_df).isEmpty()
    assert collect_sorted_rows(find_rejected_readings(raw_df), "reason") == [
        ("missing_field",)
    ]


def test_reports_rejected_readings_and_row_counts_by_stage(raw):
    assert collect_sorted_rows(find_rejected_readings(raw), "reading_id", "reason") == [
        (5, "bad_value"),
        (6, "missing_tax_id"),
    ]
    assert collect_sorted_rows(audits.count_rows_by_stage(raw)) == [
        ("all", 9, 8, 5, 4),
        ("api", 1, 1, 1, 1),
        ("csv", 8, 7, 4, 3),
    ]


def test_reports_source_conflicts(raw):
    conflicts_df = audits.find_source_conflicts(clean_readings(raw))
    assert collect_sorted_rows(
        conflicts_df, "indicator", "csv_value", "api_value", "conflict_kind"
    ) == [
        ("DEC", 2.0, None, "lost"),
        ("FEC", 1.0, 3.0, "changed"),
    ]


def test_codes_differing_in_case_or_whitespace_get_distinct_columns():
    names = [
        pivoting.indicator_column_name(code)
        for code in ("DEC", "dec", "DEC ", "Dec", "", "D.E`C")
    ]
    assert names[0] == "ind_dec"
    assert len({name.lower() for name in names}) == len(names)
    assert all(name.isidentifier() for name in names)


def test_pivots_high_cardinality_indicator_codes(spark):
    codes = [
        "DEC",
        "dec",
        "DEC ",
        "",
        "feed",
        "a.b`c",
        *(f"X{number}" for number in range(1500)),
    ]
    lines = [f"A;1;1;N;2020;{n % 2 + 1};{code};{n}" for n, code in enumerate(codes * 2)]
    cleaned_df = clean_readings(make_raw_readings_df(spark, lines))
    wide_df = pivoting.pivot_indicators(
        cleaned_df, pivoting.discover_indicators(cleaned_df)
    )
    expected = [(code, 1, 1, n + len(codes) / 2) for n, code in enumerate(codes)]
    expected += [(code, 0, 2, None) for code in ("FEC", "DIC", "FIC")]
    assert collect_sorted_rows(pivoting.profile_indicators(wide_df)) == sorted(expected)


def test_merge_is_idempotent(spark):
    rows = [
        staged(1, feed="api"),
        staged(2),
        staged(2),
        staged(3, month=2),
        staged(4, month=2),
    ]
    merged_df = merge_staged_sources(make_extract_df(spark, "staged_months", rows))
    assert collect_sorted_rows(merged_df, "staged_id", "n_replaced") == [(1, 1), (4, 1)]
    remerged_df = merge_staged_sources(merged_df.drop("n_replaced"))
    assert collect_sorted_rows(remerged_df, "staged_id", "n_replaced") == [
        (1, 0),
        (4, 0),
    ]


def test_reports_all_rule_violations(spark):
    rows = [make_fact(str(year), year) for year in (1999, 2000, 2025, 2026, None)]
    rows += [
        make_fact("negative", dec=-1.0, ind_fec=-2.0),
        make_fact("unreported", month=13, dec=None),
    ]
    assert collect_sorted_rows(
        find_failure_cases(make_extract_df(spark, "set_months", rows), ["set_id"])
    ) == [
        ("1999", "ref_year", "in_range", 1999.0),
        ("2026", "ref_year", "in_range", 2026.0),
        ("None", "ref_year", "not_null", None),
        ("negative", "ind_dec", "non_negative", -1.0),
        ("negative", "ind_fec", "non_negative", -2.0),
    ]


def test_validation_rules_are_configurable(spark):
    rules = ValidationRules(
        year_range=(2000, 2030), non_negative=("ind_fec",), month_range=(1, 12)
    )
    df = make_extract_df(
        spark, "set_months", [make_fact(year=2026, month=13, dec=-1.0)]
    )
    assert collect_sorted_rows(find_failure_cases(df, [], rules)) == [
        ("ref_month", "in_range", 13.0)
    ]


def test_schema_check_reports_all_mismatches_and_allows_extra_columns(spark):
    df = make_extract_df(spark, "set_months", [])
    check_schema(df.withColumn("note", lit("extra")))
    expected_message = (
        "ref_year must be int but is string; ind_fic must be double but is absent"
    )
    with pytest.raises(SchemaMismatchError, match=expected_message):
        check_schema(df.drop("ind_fic").withColumn("ref_year", lit("2020")))
