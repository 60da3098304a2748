"""Test data builders and result comparison helpers."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltledger import limits
from voltledger.schema import RAW_COLUMNS, RAW_FIELDS
from voltledger.sources.extracts import SCHEMAS

CSV_HEADER = ";".join(RAW_FIELDS)
# Session settings that force small inputs through the large-data code paths.
LARGE_DATA_CONF = {
    limits.MAX_BROADCAST_BYTES.setting: "-1",
    limits.ROWS_PER_SALT.setting: "20",
    limits.MAX_GROUP_ROWS.setting: "2",
    limits.MAX_WHOLE_FILE_BYTES.setting: "0",
    limits.MAX_NAMED_PARTITIONS.setting: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def make_timestamp(day_offset: float) -> datetime:
    """Return the UTC timestamp ``day_offset`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_fact(set_id="1", year=2020, month=1, dec=1.0, **overrides) -> dict:
    """Build a fact table row."""
    return {
        "distributor": "ALFA",
        "tax_id": "111",
        "set_id": set_id,
        "set_name": f"Set {set_id}",
        "ref_year": year,
        "ref_month": month,
        "ind_dec": dec,
        "ind_fec": 0.0,
        "ind_dic": 0.0,
        "ind_fic": 0.0,
        **overrides,
    }


def history(values: Iterable[float | None], **overrides) -> list[dict]:
    """Build one set's monthly fact rows starting in January 2010; ``None`` skips a month."""
    return [
        make_fact(
            year=2010 + index // 12, month=index % 12 + 1, dec=float(value), **overrides
        )
        for index, value in enumerate(values)
        if value is not None
    ]


def staged(
    staged_id: int, on_day: float = 0, load_id: int = 1, feed="csv", **fields
) -> dict:
    """Build a staged wide-format row with its load metadata."""
    metadata = {
        "staged_id": staged_id,
        "load_id": load_id,
        "staged_at": make_timestamp(on_day),
        "feed": feed,
    }
    return {**metadata, **make_fact(**fields)}


def make_reading(reading_id: int, line: str, feed="csv", on_day: float = 0) -> dict:
    """Build a raw reading from eight semicolon-delimited fields; ``?`` represents null."""
    fields = [None if field == "?" else field for field in line.split(";")]
    metadata = {
        "reading_id": reading_id,
        "feed": feed,
        "received_at": make_timestamp(on_day),
    }
    return {**metadata, **dict(zip(RAW_COLUMNS, fields, strict=True))}


def make_arrow_table(extract: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the extract's schema. Requires an active Spark session."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[extract]))
    )


def write_extracts(output_dir: Path, extracts: dict[str, list[dict]]) -> str:
    """Write all extracts as Parquet and return the directory path. Omitted extracts are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, extracts.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_extract_df(
    spark: SparkSession, extract: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the extract's schema."""
    return spark.createDataFrame(make_arrow_table(extract, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per extract."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles match to about 9 digits."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert left.type.id == right.type.id, left.name
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    for left, right in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert left == right or all(map(_is_close, left.values(), right.values())), (
            left,
            right,
        )


def get_physical_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Return the DataFrame's formatted physical plan as text."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count rows ``read`` from files and ``shuffled`` by the block's jobs. Populated on exit."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        store.lastStageAttempt, {stage for job in jobs for stage in job.stageIds}
    ):
        counts.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other
