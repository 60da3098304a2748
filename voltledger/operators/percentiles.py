"""Exact and approximate percentile ranks of values within a distributor's history.

``pct_below`` is the percentage of records strictly below the value. Lower values are better, so it
is the percentage of records that *outperform* the value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from voltledger.operators.choices import resolve_selections
from voltledger.operators.indicators import (
    aggregate_indicators,
    is_available,
    unpivot_indicators,
)
from voltledger.operators.lookup import join_lookup
from voltledger.operators.ordering import running_total
from voltledger.schema import FACT_KEY, SERIES_KEY
from voltledger.scratch import materialize

STANDARD_PERCENTILES = (5, 25, 50, 75, 95, 99)
# Half the quantile spacing is 0.25 percentage points and sketch error adds about 0.03, so an
# estimated percentile rank is within 0.3 points of the exact one.
SUMMARY_POINTS = 200
_SKETCH_SIZE = 8192
# Pre-merge each distributor's sketches into this many buckets, so a two-stage merge scales to a
# million tasks with no task merging more than about a thousand sketches.
_MERGE_BUCKETS = 1024


def with_pct_below(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the exact ``pct_below`` of each row's ``value_col`` within its group."""
    histogram = df.groupBy(*group_cols, value_col).agg(count("*").alias("n"))
    ranks = _compute_pct_below(histogram, group_cols, value_col).select(
        *group_cols, value_col, "pct_below"
    )
    return join_lookup(df, ranks, [*group_cols, value_col]).select(
        *df.columns, "pct_below"
    )


def record_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the percentile rank of every stored value within its distributor's full history."""
    values = _figures(facts, FACT_KEY)
    join_keys = [*SERIES_KEY, "value"]
    ranks = _compute_pct_below(
        values.groupBy(*join_keys).agg(count("*").alias("n")), SERIES_KEY, "value"
    )
    never_reported = (col("value") == 0) & (col("n") == col("group_total"))
    # Keep unreported zeros in the lookup: they are frequent and would be shuffled without an entry.
    pct_below = when(~never_reported, col("pct_below"))
    rank_lookup = ranks.select(*join_keys, "n", pct_below.alias("pct_below"))
    ranked = join_lookup(values, rank_lookup, join_keys, counts="n").filter(
        isnotnull("pct_below")
    )
    return ranked.select(*SERIES_KEY, *FACT_KEY[1:], "value", "pct_below")


def what_if_percentiles(selections: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each candidate value's exact percentile rank within its distributor's full history.

    Candidates are added to the history's histogram with weight 0, so a single running total ranks
    them all without joining requests to individual history rows.
    """
    requests = materialize(resolve_selections(selections, facts))
    candidates = requests.filter("available").select(
        *SERIES_KEY, col("candidate").alias("value"), lit(True).alias("asked")
    )
    histogram = (
        _figures(facts, ["distributor"])
        .withColumn("asked", lit(False))
        .unionByName(candidates)
        .groupBy(*SERIES_KEY, "value")
        .agg(count_if(~col("asked")).alias("n"), bool_or("asked").alias("asked"))
    )
    candidate_ranks = (
        _compute_pct_below(histogram, SERIES_KEY, "value")
        .filter("asked")
        .select(*SERIES_KEY, col("value").alias("candidate"), "pct_below")
    )
    return join_lookup(
        requests, candidate_ranks, [*SERIES_KEY, "candidate"], "left"
    ).select("selection_id", *SERIES_KEY, "candidate", "n_history", "pct_below")


def summarize_histories(
    facts: DataFrame, n_quantiles: int = SUMMARY_POINTS
) -> DataFrame:
    """Return evenly spaced ``quantiles`` and the exact row count per available indicator series."""
    probabilities = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    return _build_sketches(facts).select(
        *SERIES_KEY,
        col("n_rows").alias("n_history"),
        _get_sketch_quantiles(probabilities).alias("quantiles")
    )


def estimate_percentiles(selections: DataFrame, summaries: DataFrame) -> DataFrame:
    """Estimate percentile ranks from summaries for selections with an indicator and a value."""
    columns = ["selection_id", "distributor", "indicator_code", "what_if_value"]
    requests = selections.select(*columns).dropna().distinct()
    value = col("what_if_value")
    n_below = array_position(sort_array(array_append("quantiles", value)), value) - 1
    pct_below = 100.0 * n_below / size("quantiles")
    return join_lookup(
        requests,
        summaries.withColumnRenamed("indicator", "indicator_code"),
        ["distributor", "indicator_code"],
    ).select(*columns, "n_history", pct_below.alias("pct_below"))


def estimate_indicator_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = STANDARD_PERCENTILES
) -> DataFrame:
    """Estimate indicator quantiles per distributor and across all reporting distributors."""
    probabilities = [percentile / 100 for percentile in percentiles]
    per_distributor = materialize(_build_sketches(facts)).withColumn(
        "scope", lit("distributor")
    )
    bucket = pmod(F.hash("distributor"), lit(_MERGE_BUCKETS))
    partial_sketches = _merge_sketches(
        per_distributor.withColumn("lane", bucket), "indicator", "lane"
    )
    nationwide = _merge_sketches(partial_sketches, "indicator").withColumn(
        "scope", lit("all")
    )
    estimates = map_from_arrays(
        lit(list(percentiles)), _get_sketch_quantiles(probabilities)
    )
    return (
        per_distributor.unionByName(nationwide, allowMissingColumns=True)
        .select("*", explode(estimates).alias("percentile", "estimate"))
        .select("scope", *SERIES_KEY, "percentile", "n_rows", "estimate")
    )


def _build_sketches(facts: DataFrame) -> DataFrame:
    """Build a KLL ``sketch`` and exact ``n_rows`` per distributor and available indicator."""
    partial_sketches = aggregate_indicators(
        facts.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS),
        ["distributor", "lane"],
        lambda value: {
            "n_rows": count("*"),
            "available": is_available(value),
            "sketch": kll_sketch_agg_double(value, _SKETCH_SIZE),
        },
    )
    return _merge_sketches(partial_sketches, *SERIES_KEY).filter("available")


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        bool_or("available").alias("available"),
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    )


def _get_sketch_quantiles(probabilities: list[float]) -> Column:
    return kll_sketch_get_quantile_double("sketch", lit(probabilities))


def _figures(facts: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    return unpivot_indicators(facts, id_cols, lambda value: {"value": value})


def _compute_pct_below(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    n_below = col("running_total") - col("n")
    cumulative_counts = running_total(histogram, group_cols, [value_col], "n")
    return cumulative_counts.withColumn(
        "pct_below", 100.0 * n_below / col("group_total")
    )
