"""Tests for tables, exports and scratch space, including worst-case job failures."""

import shutil
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.awkward import DISTRIBUTOR_NAMES
from tests.support import make_fact, make_extract_df, collect_sorted_rows
from voltledger.schema import FACT_COLUMNS, FACT_KEY
from voltledger.scratch import new_scratch_path, get_shared_folder, working_tables
from voltledger.session import run_concurrently, session_settings
from voltledger.storage.export import (
    read_download_index,
    export_csv,
    read_distributor,
    read_downloads,
    read_export,
)
from voltledger.storage.table import FACT_FORMATS, Table, TableNotFound, fact_table

LONG_NAMES = ["x" * 220, "x" * 300, "x" * 299 + "y", "/" * 73, "/" * 74, "é" * 200]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedJobFailure


@pytest.fixture
def facts(spark):
    rows = [
        make_fact("1"),
        make_fact("2"),
        make_fact("1", 2021),
        make_fact("3", distributor="BETA"),
    ]
    return make_extract_df(spark, "set_months", rows)


@pytest.fixture
def table(spark, tmp_path, facts) -> Table:
    target_table = fact_table(spark, str(tmp_path / "my [facts] 100%"))
    target_table.replace(facts)
    return target_table


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.location()).glob("ref_year=*/distributor=*/*.parquet"))


def test_special_and_long_partition_values_round_trip(spark, table):
    names = [*DISTRIBUTOR_NAMES, "~", "é+~%", "x._COPYING_", "..", "a:b", "%41"]
    names += ["null", "2020-01-01", "\t\n", "~~", *LONG_NAMES]
    df = make_extract_df(
        spark, "set_months", [make_fact(distributor=name) for name in names]
    )
    table.replace(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert all(path.parent.name.isascii() for path in list_data_files(table))
    for name in names:
        assert collect_sorted_rows(read_distributor(table, name), "distributor") == [
            (name,)
        ]


def test_replace_supersedes_all_existing_partitions(table, facts):
    previous_location = table.location()
    table.replace(facts.filter("ref_year = 2021"))
    assert collect_sorted_rows(table.read(), "set_id", "ref_year") == [("1", 2021)]
    assert table.superseded() == [previous_location]


def test_empty_table_preserves_schema(table, facts):
    table.replace(facts.limit(0))
    assert table.read().dtypes == facts.dtypes
    assert table.read().isEmpty()


def test_reading_missing_table_raises_table_not_found(spark, tmp_path):
    missing_table = fact_table(spark, str(tmp_path / "nowhere"))
    assert not missing_table.exists()
    with pytest.raises(TableNotFound, match="nowhere"):
        missing_table.read()


def test_failed_write_preserves_existing_rows(table, facts):
    with pytest.raises(PySparkException):
        table.replace(facts.withColumn("ind_dec", raise_error("lost").cast("double")))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(facts)


def test_uncommitted_data_is_not_visible_to_readers(table, facts, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(table, "publish", stop)
        table.replace(facts.withColumn("ind_dec", lit(7.0)))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(facts)
    table.replace(facts.withColumn("ind_dec", lit(8.0)))
    assert collect_sorted_rows(table.read(), "ind_dec") == [(8.0,)] * 4


def test_upsert_rewrites_only_affected_partitions(spark, table, either_size):
    original_files = list_data_files(table)
    table.upsert(
        make_extract_df(
            spark, "set_months", [make_fact("2", dec=5.0), make_fact("9", dec=6.0)]
        ),
        FACT_KEY,
    )
    assert len(original_files & list_data_files(table)) == 2
    updated_df = table.read().filter("ref_year = 2020 and distributor = 'ALFA'")
    assert collect_sorted_rows(updated_df, "set_id", "ind_dec") == [
        ("1", 1.0),
        ("2", 5.0),
        ("9", 6.0),
    ]


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, table, monkeypatch
):
    updates_df = make_extract_df(spark, "set_months", [make_fact("2", dec=5.0)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(table, "_apply", stop)
        table.upsert(updates_df, FACT_KEY)
    # Simulate the worst case: the old partition is deleted but its replacement is not yet in place.
    shutil.rmtree(Path(table.location(), "ref_year=2020", "distributor=ALFA"))
    table.upsert(updates_df, FACT_KEY)
    table.upsert(
        make_extract_df(spark, "set_months", [make_fact("2", dec=6.0)]), FACT_KEY
    )
    table.recover()
    assert collect_sorted_rows(table.read(), "set_id", "ind_dec") == [
        ("1", 1),
        ("1", 1),
        ("2", 6),
        ("3", 1),
    ]


def test_new_columns_are_null_in_unmodified_partitions(table, facts):
    table.replace_partitions(
        facts.filter("ref_year = 2021").withColumn("note", lit("new"))
    )
    assert collect_sorted_rows(table.read(), "ref_year", "note") == [
        (2020, None)
    ] * 3 + [(2021, "new")]


def test_reads_do_not_open_files_in_pruned_partitions(table, facts):
    for path in list_data_files(table):
        if "distributor=BETA" not in path.parts:
            path.write_bytes(b"made unreadable for the test")
    assert collect_sorted_rows(read_distributor(table, "BETA"), "set_id") == [("3",)]
    assert collect_sorted_rows(
        table.read_partitions(facts.filter("set_id = '3'")), "set_id"
    ) == [("3",)]


def test_reads_do_not_list_files_in_pruned_partitions(table, facts):
    assert len(table.read().inputFiles()) == 3
    assert len(read_distributor(table, "BETA").inputFiles()) == 1
    assert len(table.read(ref_year=2020).inputFiles()) == 2
    assert len(table.read_partitions(facts.filter("ref_year = 2021")).inputFiles()) == 1


def test_concurrent_jobs_can_share_partition_pruned_dataframe(spark, table):
    rows = [make_fact(str(n), distributor=f"FORÇA {n}") for n in range(200)]
    facts_df = make_extract_df(spark, "set_months", rows)
    table.replace(facts_df)
    selected_df = facts_df.filter("set_id in ('7', '150')")
    shared_df = table.read_partitions(selected_df)
    barrier = Barrier(4, timeout=60)

    def read() -> list[tuple]:
        barrier.wait()
        return collect_sorted_rows(shared_df)

    expected = [collect_sorted_rows(selected_df)] * 4
    for _ in range(15):
        assert run_concurrently(spark, *[read] * 4) == expected


def test_missing_partitions_return_no_rows(spark, table, facts):
    missing_partition_df = make_extract_df(
        spark, "set_months", [make_fact(year=2021, distributor="BETA")]
    )
    result_dfs = [table.read(distributor=name) for name in ("ALF", "ALFA ", None)]
    for df in (*result_dfs, table.read_partitions(missing_partition_df)):
        assert (df.dtypes, df.collect()) == (facts.dtypes, [])


def test_reads_null_and_negative_partition_values(spark, table, facts, either_size):
    for row in (
        make_fact(year=None),
        make_fact(year=-1),
        make_fact(distributor=None),
        make_fact(distributor="{a,b}"),
    ):
        edge_case_df = make_extract_df(spark, "set_months", [row])
        table.replace(facts.union(edge_case_df))
        assert collect_sorted_rows(
            table.read_partitions(edge_case_df)
        ) == collect_sorted_rows(edge_case_df)


def test_export_preserves_special_characters_and_numeric_precision(spark, tmp_path):
    names = ["", " padded ", '""', 'a "b", c', "two\nlines", "cr\rlf\r\n"]
    names += ["#hash", "end\\", "São", "NA"]
    values = [0.1 + 0.2, 1e-300, 1.7976931348623157e308, 123456789.125]
    rows = [
        make_fact(
            f"00{index}",
            month=index,
            dec=values[index % 4],
            distributor=name,
            set_name=name,
        )
        for index, name in enumerate([*names, *DISTRIBUTOR_NAMES, *LONG_NAMES])
    ]
    facts_df = make_extract_df(spark, "set_months", rows)
    export_csv(facts_df, str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path)), *FACT_COLUMNS
    ) == collect_sorted_rows(facts_df)
    assert collect_sorted_rows(
        read_downloads(spark, str(tmp_path)), *FACT_COLUMNS
    ) == collect_sorted_rows(facts_df)


def test_export_writes_plain_csv_and_overwrites_previous_export(spark, tmp_path, facts):
    export_csv(facts, str(tmp_path))
    export_dir = export_csv(facts.filter("distributor = 'BETA'"), str(tmp_path))
    (file,) = Path(export_dir).glob("*=BETA/*.csv")
    assert file.read_text(encoding="utf-8").splitlines() == [
        ",".join([*FACT_COLUMNS, "month_start"]),
        "BETA,111,3,Set 3,2020,1,1.0,0.0,0.0,0.0,2020-01-01",
    ]
    assert list(tmp_path.rglob("*.csv")) == [file]
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 1
    )
    assert collect_sorted_rows(read_download_index(spark, str(tmp_path))) == [
        ("BETA", "BETA_dados_completos.csv", f"file:{file}", file.stat().st_size)
    ]


@pytest.mark.parametrize("table_format", FACT_FORMATS)
def test_upsert_preserves_table_format_and_long_partition_values(
    spark, tmp_path, table_format
):
    table = fact_table(spark, str(tmp_path), table_format)
    table.replace(
        make_extract_df(
            spark, "set_months", [make_fact(), make_fact(distributor="x" * 300)]
        )
    )
    table.upsert(
        make_extract_df(spark, "set_months", [make_fact("2", distributor="x" * 300)]),
        FACT_KEY,
    )
    expected = [("ALFA", "1"), ("x" * 300, "1"), ("x" * 300, "2")]
    assert collect_sorted_rows(table.read(), "distributor", "set_id") == expected
    assert {file.suffix for file in tmp_path.rglob("part-*")} == {f".{table_format}"}


def test_working_tables_are_cleaned_up_on_failure(spark, facts):
    with pytest.raises(SimulatedJobFailure), working_tables(spark) as materialize:
        [file, *_] = materialize(facts).inputFiles()
        stop()
    assert not Path(file.removeprefix("file://")).parents[1].exists()


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_failure(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.pivotMaxValues"]
    original_values = [spark.conf.get(key) for key in config_keys]
    with pytest.raises(SimulatedJobFailure), session_settings(
        spark, dict.fromkeys(config_keys, "3")
    ):
        stop()
    assert [spark.conf.get(key) for key in config_keys] == original_values


def test_steps_run_concurrently_and_inherit_job_description(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(n_rows: int) -> tuple[int, str]:
        barrier.wait()
        return spark.range(n_rows).count(), context.getLocalProperty(
            "spark.job.description"
        )

    context.setJobDescription("nightly")
    results = run_concurrently(spark, lambda: run_step(3), lambda: run_step(5))
    context.setJobDescription(None)
    assert results == [(3, "nightly"), (5, "nightly")]


def test_step_failure_propagates_after_other_steps_complete(spark, table, facts):
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(spark, stop, lambda: table.replace(facts.limit(1)))
    assert table.read().count() == 1
