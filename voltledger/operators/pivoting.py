"""Pivot cleaned readings from long to wide format, one row per set and month, and add set names.

Indicator codes are not a fixed list, and bad data can inflate their cardinality. When there are
many codes, they are shuffled as one map per row and only expanded in the final projection.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnull,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from voltledger.limits import get_task_count
from voltledger.operators.cleaning import has_pivot_key
from voltledger.operators.lookup import Lookup
from voltledger.operators.ordering import deduplicate_keep_last
from voltledger.schema import FACT_COLUMNS, INDICATORS, PIVOT_KEY
from voltledger.scratch import Materializer, write_out
from voltledger.session import small_tasks

# Indicator code to column name. The ``None`` key names the map column holding all remaining codes.
IndicatorColumnMap = Mapping[str | None, str]

# Default name for sets missing from the name lookup.
UNKNOWN_SET_NAME = "Não identificado"
OTHER_INDICATORS = "other_indicators"

# Readings that cancel out must not leave a tiny negative mean, which would fail validation.
_ZERO_TOLERANCE = 1e-12
# Up to this many codes, conditional aggregation is cheaper than the extra shuffle to build a map.
_MAX_DIRECT_PIVOT_CODES = 32


def indicator_column_name(code: str) -> str:
    """Return a stable column name. Nonstandard codes get a hash suffix, as Spark ignores case."""
    if re.fullmatch("[A-Z0-9]+", code):
        return f"ind_{code.lower()}"
    sanitized = re.sub("[^a-z0-9]", "", code.lower())
    return f"ind_{sanitized}_{hashlib.sha256(code.encode()).hexdigest()[:10]}"


def discover_indicators(cleaned: DataFrame) -> IndicatorColumnMap:
    """Map the four standard indicators and all codes in rows with a pivot key to column names.

    Beyond ``spark.sql.pivotMaxValues`` codes, the least frequent go in the ``other_indicators`` map.
    """
    max_codes = int(cleaned.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    counts = cleaned.filter(has_pivot_key()).groupBy("indicator").count()
    top_codes = [
        row.indicator
        for row in counts.orderBy(desc("count"), "indicator").take(max_codes + 1)
    ]
    column_map = {
        code: indicator_column_name(code)
        for code in (*INDICATORS, *sorted(top_codes[:max_codes]))
    }
    return column_map | ({None: OTHER_INDICATORS} if len(top_codes) > max_codes else {})


def indicator_means(column_map: IndicatorColumnMap = INDICATORS) -> list[Column]:
    """Return aggregate expressions for the mean reading of each indicator code."""
    return [
        _alias_with_code_metadata(
            avg(when(col("indicator") == code, col("value"))), name, code
        )
        for code, name in column_map.items()
    ]


def pivot_indicators(
    cleaned: DataFrame, column_map: IndicatorColumnMap = INDICATORS
) -> DataFrame:
    """Pivot by feed, tax id, set and month. Duplicates are averaged; unreported values are null."""
    return expand_indicator_map(
        gather_indicators(cleaned.filter(has_pivot_key()), column_map), column_map
    )


def gather_indicators(
    cleaned: DataFrame, column_map: IndicatorColumnMap, **max_exprs: Column
) -> DataFrame:
    """Pivot readings, leaving high-cardinality codes in a map; add the max of each ``max_exprs``."""
    keys = ["feed", *PIVOT_KEY]
    # Put the most selective column first to minimize comparisons if Spark uses a sort aggregate.
    group_cols = sorted(keys, key=lambda name: name != "set_id")
    extra_aggs = [F.max(expr).alias(name) for name, expr in max_exprs.items()]
    if _can_pivot_directly(column_map):
        wide = cleaned.groupBy(*group_cols).agg(
            *indicator_means(column_map), *extra_aggs
        )
    else:
        means = cleaned.groupBy(*group_cols, "indicator").agg(
            avg("value").alias("value"), *extra_aggs
        )
        map_entry = when(
            ~col("indicator").isin(*INDICATORS), struct("indicator", "value")
        )
        wide = means.groupBy(*group_cols).agg(
            *indicator_means(),
            map_from_entries(collect_list(map_entry)).alias(OTHER_INDICATORS),
            *[F.max(name).alias(name) for name in max_exprs],
        )
    return wide.select(*keys, *wide.columns[len(keys) :])


def expand_indicator_map(
    aggregated: DataFrame, column_map: IndicatorColumnMap
) -> DataFrame:
    """Expand the map column from :func:`gather_indicators` into columns in a single projection."""
    if _can_pivot_directly(column_map):
        return aggregated
    codes = {
        name: code
        for code, name in column_map.items()
        if code not in (None, *INDICATORS)
    }
    key_literals = {
        name: f"string(X'{code.encode().hex()}')" for name, code in codes.items()
    }
    select_exprs = [
        f"{OTHER_INDICATORS}[{key}] AS {name}" for name, key in key_literals.items()
    ]
    if None in column_map:
        is_unmapped = (
            f"code NOT IN ({', '.join(key_literals.values())})"
            if key_literals
            else "true"
        )
        select_exprs.append(
            f"map_filter({OTHER_INDICATORS}, (code, _) -> {is_unmapped}) AS {column_map[None]}"
        )
    wide = aggregated.selectExpr(
        *aggregated.drop(OTHER_INDICATORS).columns, *select_exprs
    )

    def with_code_metadata(field: StructField) -> StructField:
        return StructField(
            field.name, field.dataType, metadata={"indicator": codes[field.name]}
        )

    return wide.to(
        StructType(
            [with_code_metadata(f) if f.name in codes else f for f in wide.schema]
        )
    )


def gather_with_names(
    cleaned: DataFrame,
    order_by: Sequence[str],
    column_map: IndicatorColumnMap,
    materializer: Materializer = write_out,
) -> tuple[DataFrame, DataFrame]:
    """Return aggregated rows that have a pivot key and each set's latest name, in a single scan.

    Finding the latest name requires a sort, so both results are materialized here in small tasks.
    """
    with small_tasks(cleaned):
        aggregated = materializer(
            gather_indicators(
                cleaned, column_map, sighting=struct(*order_by, "set_name")
            )
        )
    latest_name = F.max("sighting")["set_name"].alias("set_name")
    with small_tasks(aggregated):
        set_names = materializer(aggregated.groupBy("set_id", "feed").agg(latest_name))
    return aggregated.filter(has_pivot_key()).drop("sighting"), set_names


def fill_indicators(wide: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Replace nulls in the four standard indicators with ``fill``; ``None`` leaves them null."""

    def fill_and_snap_to_zero(mean: Column) -> Column:
        return (
            when(mean.isNull(), fill)
            .when(F.abs(mean) <= _ZERO_TOLERANCE, 0.0)
            .otherwise(mean)
        )

    filled_cols = {
        name: _alias_with_code_metadata(fill_and_snap_to_zero(col(name)), name, code)
        for code, name in INDICATORS.items()
    }
    return wide.select(*[filled_cols.get(name, name) for name in wide.columns])


def get_latest_set_names(
    cleaned: DataFrame, order_by: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """Return the latest name by ``order_by`` and the name count ``n_names`` per feed and set."""
    *source_cols, position_col = order_by
    # Pre-aggregate on the numeric position so the full scan of the readings uses a hash aggregate.
    name_occurrences = cleaned.groupBy("feed", "set_id", "set_name", *source_cols).agg(
        F.max(position_col).alias(position_col)
    )
    if source_cols:
        name_occurrences = deduplicate_keep_last(
            name_occurrences, ["feed", "set_id", "set_name"], order_by
        )
    return deduplicate_keep_last(
        name_occurrences, ["feed", "set_id"], order_by, n_names=count("*")
    )


def join_set_names(
    wide: DataFrame, set_names: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Join set names to wide rows on feed and set id, and put the fact columns first.

    If the names are too large to broadcast, the join uses ``n_tasks``; by default Spark chooses.
    """
    join_keys = ["feed", "set_id"]
    joined = Lookup(set_names.select(*join_keys, "set_name")).join_in_tasks(
        wide, join_keys, "left", n_tasks
    )
    extra_cols = [name for name in wide.columns if name not in FACT_COLUMNS]
    return joined.fillna({"set_name": UNKNOWN_SET_NAME}).select(
        *FACT_COLUMNS, *extra_cols
    )


def standardize(
    cleaned: DataFrame,
    order_by: Sequence[str] = ("reading_id",),
    column_map: IndicatorColumnMap = INDICATORS,
    fill: float | None = 0.0,
) -> DataFrame:
    """Pivot cleaned readings, fill nulls and join set names, independently for each feed."""
    aggregated, set_names = gather_with_names(cleaned, order_by, column_map)
    n_tasks = get_task_count(cleaned.sparkSession, aggregated.count())
    return expand_indicator_map(
        join_set_names(fill_indicators(aggregated, fill), set_names, n_tasks),
        column_map,
    )


def profile_indicators(wide: DataFrame) -> DataFrame:
    """Return the non-null count, null count and mean per code, including codes in the map column."""
    codes = {
        f.name: f.metadata["indicator"]
        for f in wide.schema
        if "indicator" in f.metadata
    }
    code_literals = ", ".join(
        f"string(X'{code.encode().hex()}')" for code in codes.values()
    )
    code_lookup = wide.sparkSession.sql(
        f"SELECT posexplode(array({code_literals})) AS (place, indicator)"
    )
    unpivoted = wide.selectExpr(
        f"posexplode(array({', '.join(codes)})) AS (place, value)"
    )
    profiles = unpivoted.groupBy("place").agg(
        count("value").alias("n_filled"),
        count_if(isnull("value")).alias("n_null"),
        avg("value").alias("mean_value"),
    )
    result = (
        code_lookup.join(profiles, "place", "left")
        .fillna(0, ["n_filled", "n_null"])
        .drop("place")
    )
    return (
        result.unionByName(_profile_other_indicators(wide))
        if OTHER_INDICATORS in wide.columns
        else result
    )


def _profile_other_indicators(wide: DataFrame) -> DataFrame:
    """Profile the codes in the map column. A code missing from a row's map counts as null."""
    n_null = wide.select(count("*")).scalar() - col("n_filled")
    return (
        wide.select(explode(OTHER_INDICATORS).alias("indicator", "value"))
        .groupBy("indicator")
        .agg(count("value").alias("n_filled"), avg("value").alias("mean_value"))
        .withColumn("n_null", n_null)
    )


def _can_pivot_directly(column_map: IndicatorColumnMap) -> bool:
    return len(column_map) <= _MAX_DIRECT_PIVOT_CODES and None not in column_map


def _alias_with_code_metadata(column: Column, name: str, code: str) -> Column:
    """Alias an indicator column and record its exact code in metadata persisted with the table."""
    return column.alias(name, metadata={"indicator": code})
