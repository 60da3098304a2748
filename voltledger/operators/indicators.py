"""Helpers that apply the same logic to all four indicator columns.

Facts are aggregated in wide format and then unpivoted to one row per indicator, which shuffles
a quarter of the rows that unpivoting first would.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from voltledger.operators.lookup import join_lookup
from voltledger.schema import INDICATOR_COLUMNS, INDICATORS, SERIES_KEY
from voltledger.scratch import materialize

MetricsBuilder = Callable[[Column], dict[str, Column]]


def build_indicator_structs(metrics_fn: MetricsBuilder) -> Column:
    """Build an array of four structs, each with an ``indicator`` code and its named metrics."""

    def build_struct(code: str, value: Column) -> Column:
        metric_cols = [metric.alias(name) for name, metric in metrics_fn(value).items()]
        return struct(lit(code).alias("indicator"), *metric_cols)

    return array(*[build_struct(code, col(name)) for code, name in INDICATORS.items()])


def unpivot_indicators(
    facts: DataFrame, id_cols: Sequence[str], metrics_fn: MetricsBuilder
) -> DataFrame:
    """Unpivot to one row per input row and indicator, with row-level or window metrics."""
    wide = facts.select(*id_cols, build_indicator_structs(metrics_fn).alias("_figures"))
    return wide.select(*id_cols, inline("_figures"))


def aggregate_indicators(
    facts: DataFrame, keys: Sequence[str], metrics_fn: MetricsBuilder
) -> DataFrame:
    """Aggregate metrics by ``keys``, returning one row per group and indicator."""
    wide = facts.groupBy(*keys).agg(
        build_indicator_structs(metrics_fn).alias("_figures")
    )
    return wide.select(*keys, inline("_figures"))


def is_available(value: Column) -> Column:
    """Aggregate check that an indicator was ever reported. A stored 0 may mean "not reported"."""
    return F.max(value) > 0


def get_available_indicators(facts: DataFrame) -> DataFrame:
    """Return the (distributor, indicator) pairs with at least one positive value."""
    flags = aggregate_indicators(
        facts, ["distributor"], lambda value: {"available": is_available(value)}
    )
    return flags.filter("available").select(*SERIES_KEY)


def filter_available_indicators(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Keep the rows whose indicator is available for their distributor in ``facts``."""
    return join_lookup(df, get_available_indicators(facts), SERIES_KEY, "left_semi")


def aggregate_available_indicators(
    facts: DataFrame, keys: Sequence[str], metrics_fn: MetricsBuilder
) -> DataFrame:
    """Like :func:`aggregate_indicators`, but for available indicators only. Scans facts once."""
    max_cols = [F.max(name).alias(name) for name in INDICATOR_COLUMNS]
    wide = materialize(
        facts.groupBy(*keys).agg(
            build_indicator_structs(metrics_fn).alias("_figures"), *max_cols
        )
    )
    return filter_available_indicators(wide.select(*keys, inline("_figures")), wide)


def nullify_unavailable_indicators(facts: DataFrame) -> DataFrame:
    """Set the indicators that a distributor never reports to null, keeping the wide format."""
    availability = facts.groupBy("distributor").agg(
        *[
            is_available(col(name)).alias(f"reports_{name}")
            for name in INDICATOR_COLUMNS
        ]
    )
    masked_cols = {
        name: when(col(f"reports_{name}"), col(name)) for name in INDICATOR_COLUMNS
    }
    return (
        join_lookup(facts, availability, ["distributor"])
        .withColumns(masked_cols)
        .select(*facts.columns)
    )
