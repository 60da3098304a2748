"""Point-in-time KPIs for analyst selections, and their restatement by later deliveries.

Joining each selection to its distributor's versions would be quadratic. Instead, a distributor's
states, one per change timestamp, form the leaves of a segment tree. Each version's validity period
is decomposed into a few tree nodes, and values are aggregated per node. A state belongs to one node
per level, and together these nodes contain each version valid at that time exactly once. Each state
is aggregated once, however many selections reference it. Nothing is ever subtracted, so superseded
values cannot affect a maximum or leave floating-point error in a sum.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    nullifzero,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from voltledger.operators.choices import resolve_requests, selection_status
from voltledger.operators.indicators import aggregate_indicators
from voltledger.operators.lookup import Lookup, join_lookup
from voltledger.operators.ordering import running_total
from voltledger.schema import INDICATOR_COLUMNS, INDICATORS, RANKING_KEY
from voltledger.scratch import materialize, materialize_and_measure, write_out

_REQUEST_COLUMNS = ("selection_id", "distributor", "indicator_code", "ref_year")
_STATE_KEY = ("distributor", "state_no")


def selections_as_of(selections: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each selection's KPIs as of ``selected_at``, along with the current mean.

    ``history`` is the output of ``build_revision_history``.
    """
    periods = materialize(
        _merge_partial_aggregates(
            _versions_to_periods(history), "distributor", "year", "start", "end"
        )
    )
    timeline, metrics = materialize_and_measure(
        _build_timeline(selections, periods), write_out, last_state=F.max("state_no")
    )
    depth = (metrics["last_state"] or 0).bit_length()
    nodes = _aggregate_tree_nodes(periods, timeline.filter("n_changes = 1"), depth)
    requests = timeline.filter("n_changes = 0").select(*_REQUEST_COLUMNS, "state_no")
    leaf = col("state_no") + 2**depth
    path_to_root = _map_tree_levels(
        depth, lambda level: call_function("shiftright", leaf, level)
    )
    states = requests.select(*_STATE_KEY).distinct()
    state_nodes = join_lookup(
        states.withColumn("node", explode(path_to_root)), nodes, ["distributor", "node"]
    )

    available_codes = [
        when(F.max(f"{name}_worst") > 0, code) for code, name in INDICATORS.items()
    ]
    kpis_by_code = map_from_arrays(
        lit(list(INDICATORS)), array(*map(_kpis, INDICATOR_COLUMNS))
    )
    profiles = (
        _merge_partial_aggregates(state_nodes, *_STATE_KEY, "year")
        .groupBy(*_STATE_KEY)
        .agg(
            array_compact(array(*available_codes)).alias("indicators"),
            sort_array(collect_list("year"), asc=False).alias("years"),
            map_from_entries(collect_list(struct("year", kpis_by_code))).alias("kpis"),
        )
    )
    resolved = resolve_requests(join_lookup(requests, profiles, _STATE_KEY, "left"))
    is_ok = col("status") == "ok"
    as_of_kpis = resolved.withColumn("status", selection_status()).select(
        "selection_id",
        *RANKING_KEY,
        "status",
        when(is_ok, col("kpis")[col("ref_year")][col("indicator")]).alias("seen"),
    )
    return join_lookup(
        as_of_kpis, _compute_final_means(periods), RANKING_KEY, "left"
    ).select(
        "selection_id",
        *RANKING_KEY,
        *("status", "seen.*"),
        when(is_ok, col("final_mean")).alias("final_mean"),
    )


def _build_timeline(selections: DataFrame, periods: DataFrame) -> DataFrame:
    """Union selection and change events; ``state_no`` is the distributor's running change count."""
    changes = periods.select(
        "distributor", explode(array("start", "end")).alias("instant")
    )
    changes = changes.dropna().distinct().withColumn("n_changes", lit(1))
    requests = selections.select(
        *_REQUEST_COLUMNS, col("selected_at").alias("instant")
    ).distinct()
    events = requests.withColumn("n_changes", lit(0)).unionByName(
        changes, allowMissingColumns=True
    )
    has_event_key = isnotnull("distributor") & isnotnull("instant")
    order_by = ["instant", desc("n_changes"), "selection_id"]
    cumulative_counts = running_total(
        events.filter(has_event_key), ["distributor"], order_by, "n_changes"
    )
    numbered_events = cumulative_counts.select(
        *events.columns, col("running_total").alias("state_no")
    )
    return numbered_events.unionByName(
        events.filter(~has_event_key), allowMissingColumns=True
    )


def _aggregate_tree_nodes(
    periods: DataFrame, changes: DataFrame, depth: int
) -> DataFrame:
    """Aggregate values per distributor, year and tree node. Node n has children 2n and 2n + 1."""
    state_lookup = Lookup(changes.select("distributor", "instant", "state_no"))
    for bound, default_state in {"start": 0, "end": 2**depth}.items():
        keyed_periods = periods.withColumnRenamed(bound, "instant")
        periods = (
            state_lookup.join_to(keyed_periods, ["distributor", "instant"], "left")
            .withColumn(bound, coalesce("state_no", lit(default_state)) + 2**depth)
            .drop("instant", "state_no")
        )
    period_nodes = periods.withColumn("node", _explode_covering_nodes(depth))
    return _merge_partial_aggregates(period_nodes, "distributor", "year", "node")


def _versions_to_periods(history: DataFrame) -> DataFrame:
    return history.select(
        "distributor",
        col("ref_year").alias("year"),
        col("valid_from").alias("start"),
        col("valid_to").alias("end"),
        lit(1).alias("n_rows"),
        *INDICATOR_COLUMNS,
        *[col(name).alias(f"{name}_worst") for name in INDICATOR_COLUMNS],
        *[nullifzero(name).alias(f"{name}_best") for name in INDICATOR_COLUMNS],
    )


def _merge_partial_aggregates(partial_aggs: DataFrame, *keys: str) -> DataFrame:
    return partial_aggs.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            agg_func(name + suffix).alias(name + suffix)
            for name in INDICATOR_COLUMNS
            for suffix, agg_func in {"": F.sum, "_worst": F.max, "_best": F.min}.items()
        ],
    )


def _kpis(name: str) -> Column:
    return struct(
        "n_rows",
        (col(name) / col("n_rows")).alias("mean_value"),
        col(f"{name}_worst").alias("worst_value"),
        zeroifnull(f"{name}_best").alias("best_value"),
    )


def _compute_final_means(periods: DataFrame) -> DataFrame:
    return aggregate_indicators(
        periods.filter(isnull("end")).withColumnRenamed("year", "ref_year"),
        ["distributor", "ref_year"],
        lambda total: {"final_mean": F.sum(total) / F.sum("n_rows")},
    )


def _explode_covering_nodes(depth: int) -> Column:
    """Explode the interval ``[start, end)`` into the largest tree nodes it fully contains."""

    def get_boundary_nodes(level: Column) -> Column:
        left = call_function("shiftright", col("start") - 1, level) + 1
        right = call_function("shiftright", col("end"), level)
        return array(
            when((left < right) & (left % 2 == 1), left),
            when((left < right) & (right % 2 == 1), right - 1),
        )

    return explode(array_compact(flatten(_map_tree_levels(depth, get_boundary_nodes))))


def _map_tree_levels(depth: int, func: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(0), lit(depth)), func)
