"""Data quality rules that wide rows must pass before they are stored."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from voltledger.schema import INDICATOR_COLUMNS


class SchemaMismatchError(ValueError):
    """Raised when a column required by the rules is missing or has the wrong type."""


class Check(NamedTuple):
    """A single-column check, with its failure condition and the value to report on failure."""

    column_name: str
    check_name: str
    broken: Column
    failure_value: Column


@dataclass(frozen=True)
class ValidationRules:
    """Row validation rules. Ranges are inclusive; months are only checked if a range is set."""

    year_range: tuple[int, int] = (2000, 2025)
    non_negative: tuple[str, ...] = INDICATOR_COLUMNS
    month_range: tuple[int, int] | None = None

    def column_types(self) -> dict[str, str]:
        """Return the expected data type of each validated column."""
        period_types = dict.fromkeys(self._ranges(), "int")
        return {
            "distributor": "string",
            **period_types,
            **dict.fromkeys(self.non_negative, "double"),
        }

    def checks(self) -> list[Check]:
        """Return all checks. A row fails at most one per column, and null indicators fail none."""
        ranges = self._ranges()
        return [
            *[
                Check(name, "not_null", col(name).isNull(), lit(None))
                for name in ("distributor", *ranges)
            ],
            *[
                Check(name, "in_range", ~col(name).between(*bounds), col(name))
                for name, bounds in ranges.items()
            ],
            *[
                Check(name, "non_negative", col(name) < 0, col(name))
                for name in self.non_negative
            ],
        ]

    def passes(self) -> Column:
        """Return a non-null predicate that is true when a row fails no checks."""
        return ~coalesce(
            reduce(or_, [check.broken for check in self.checks()]), lit(False)
        )

    def _ranges(self) -> dict[str, tuple[int, int]]:
        month_bounds = {"ref_month": self.month_range} if self.month_range else {}
        return {"ref_year": self.year_range, **month_bounds}


DEFAULT_RULES = ValidationRules()


def check_schema(df: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> None:
    """Raise :class:`SchemaMismatchError` listing missing or mistyped columns. Extras are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {expected} but is {actual_types.get(name, 'absent')}"
        for name, expected in rules.column_types().items()
        if actual_types.get(name) != expected
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def find_failure_cases(
    df: DataFrame, keys: Sequence[str], rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per input row and failed check, identified by ``keys``."""
    check_schema(df, rules)
    check_results = [
        struct(
            lit(check.column_name).alias("column_name"),
            lit(check.check_name).alias("check_name"),
            check.failure_value.cast("double").alias("failure_value"),
            check.broken.alias("broken"),
        )
        for check in rules.checks()
    ]
    invalid = df.filter(~rules.passes())
    return (
        invalid.select(*keys, inline(array(*check_results)))
        .filter("broken")
        .drop("broken")
    )


def count_failures(df: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Count the checked and failed rows for each validated column."""
    check_schema(df, rules)
    checks = rules.checks()
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_checked"),
            count_if(
                reduce(
                    or_, [check.broken for check in checks if check.column_name == name]
                )
            ).alias("n_failed"),
        )
        for name in rules.column_types()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))
