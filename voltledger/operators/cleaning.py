"""Cast raw string readings to typed columns and report the rejected records."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from voltledger.functions.numbers import (
    cast_decimal_comma,
    is_decimal_comma,
    parse_decimal_comma,
    parse_int,
)
from voltledger.functions.text import clean_text
from voltledger.schema import PIVOT_KEY, RAW_COLUMNS, RAW_FIELDS

_STANDARD_TO_RAW_COLUMN = dict(zip(RAW_FIELDS.values(), RAW_COLUMNS))
_REQUIRED_TEXT_COLUMNS = (
    "distributor",
    "set_id",
    "set_name",
    "ref_year",
    "ref_month",
    "indicator",
)


def ensure_columns(raw: DataFrame, required: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """Add any missing required columns as null strings."""
    existing = {name.lower() for name in raw.columns}
    missing = [name for name in required if name.lower() not in existing]
    return raw.withColumns({name: lit(None).cast("string") for name in missing})


def cast_readings(raw: DataFrame) -> DataFrame:
    """Rename and cast the raw fields to the standard schema, and add a ``complete`` flag.

    A reading is complete if its value is numeric and no field other than the tax id is null. An
    unparseable year or month becomes null without making the reading incomplete. Only the set id
    and name are trimmed. Columns other than the raw fields pass through.
    """
    columns = _standardize_columns(raw, parse_decimal_comma(_raw_column("value")))
    return ensure_columns(raw).select(*columns, _is_complete().alias("complete"))


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Filter the output of :func:`cast_readings` to complete rows."""
    return typed.filter("complete").drop("complete")


def clean_readings(raw: DataFrame) -> DataFrame:
    """Combine :func:`cast_readings` and :func:`drop_incomplete`, validating each value once."""
    columns = _standardize_columns(raw, cast_decimal_comma(_raw_column("value")))
    return ensure_columns(raw).filter(_is_complete()).select(*columns)


def has_pivot_key() -> Column:
    """Check that all pivot key columns of a cleaned reading are non-null."""
    return _all_not_null(col(name) for name in PIVOT_KEY)


def find_rejected_readings(raw: DataFrame) -> DataFrame:
    """Return raw readings excluded from the pivot, with the first failed check as ``reason``."""
    has_period = _all_not_null(
        parse_int(_raw_column(name)) for name in ("ref_year", "ref_month")
    )
    reason = (
        when(_raw_column("value").isNull(), "missing_value")
        .when(~is_decimal_comma(_raw_column("value")), "bad_value")
        .when(~_has_required_text(), "missing_field")
        .when(~has_period, "bad_period")
        .when(_raw_column("tax_id").isNull(), "missing_tax_id")
    )
    return (
        ensure_columns(raw)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )


def _standardize_columns(raw: DataFrame, value: Column) -> list[Column | str]:
    typed_cols = {
        "distributor": _raw_column("distributor"),
        "tax_id": _raw_column("tax_id"),
        "set_id": clean_text(_raw_column("set_id")),
        "set_name": clean_text(_raw_column("set_name")),
        "ref_year": parse_int(_raw_column("ref_year")),
        "ref_month": parse_int(_raw_column("ref_month")),
        "indicator": _raw_column("indicator"),
        "value": value,
    }
    passthrough_cols = [name for name in raw.columns if name.lower() not in RAW_COLUMNS]
    return [
        *passthrough_cols,
        *[column.alias(name) for name, column in typed_cols.items()],
    ]


def _is_complete() -> Column:
    return _has_required_text() & is_decimal_comma(_raw_column("value"))


def _raw_column(standard_name: str) -> Column:
    return col(_STANDARD_TO_RAW_COLUMN[standard_name]).cast("string")


def _has_required_text() -> Column:
    return _all_not_null(_raw_column(name) for name in _REQUIRED_TEXT_COLUMNS)


def _all_not_null(columns: Iterable[Column]) -> Column:
    return reduce(and_, [column.isNotNull() for column in columns])
