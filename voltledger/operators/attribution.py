"""Rate/mix decomposition of the year-over-year change in a distributor's mean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, nvl, struct, when

from voltledger.operators.indicators import (
    filter_available_indicators,
    unpivot_indicators,
)
from voltledger.operators.lookup import join_lookup
from voltledger.schema import INDICATOR_COLUMNS, RANKING_KEY, SET_KEY
from voltledger.scratch import materialize

_YEAR_KEY = ("distributor", "ref_year")
_METRIC_COLUMNS = (
    "share",
    "prior_share",
    "mean_value",
    "prior_mean",
    "own_effect",
    "mix_effect",
)
_ZERO_TOLERANCE = 1e-12


def kpi_change_drivers(facts: DataFrame) -> DataFrame:
    """Compute each set's contribution to the year-over-year change in its distributor's mean.

    ``own_effect`` comes from the change in the set's mean. ``mix_effect`` comes from the change in
    its share of rows, weighted by its deviation from the distributor's prior-year mean. The effects
    for a calendar year sum to the total change.
    """
    yearly_set_totals = materialize(
        facts.groupBy(*SET_KEY, "ref_year").agg(
            count("*").alias("n"),
            *[F.sum(name).alias(name) for name in INDICATOR_COLUMNS]
        )
    )

    def aggregate_with_prior_year(*keys: str) -> DataFrame:
        """Sum by ``keys``, returning each total as a struct of current and prior-year values."""
        exploded = yearly_set_totals.withColumn("age", explode(array(lit(0), lit(1))))

        def sum_current_and_prior(name: str) -> Column:
            current, prior = (
                F.sum(when(col("age") == lag, col(name))) for lag in (0, 1)
            )
            return struct(current.alias("now"), prior.alias("prior")).alias(name)

        aligned = exploded.withColumn("ref_year", col("ref_year") + col("age"))
        return aligned.groupBy(*keys).agg(
            *map(sum_current_and_prior, ("n", *INDICATOR_COLUMNS))
        )

    year_totals = aggregate_with_prior_year(*_YEAR_KEY).filter(
        "n.now > 0 AND n.prior > 0"
    )
    year_totals = year_totals.select(
        *_YEAR_KEY, struct("n", *INDICATOR_COLUMNS).alias("all")
    )
    sums = {
        name: struct(col(name).alias("own"), col("all")[name].alias("all"))
        for name in INDICATOR_COLUMNS
    }
    joined = join_lookup(
        aggregate_with_prior_year(*_YEAR_KEY, "set_id"), year_totals, _YEAR_KEY
    ).withColumns(sums)
    effects = unpivot_indicators(joined, [*_YEAR_KEY, "set_id"], _compute_effects)
    return filter_available_indicators(effects, yearly_set_totals).select(
        *RANKING_KEY, "set_id", *_METRIC_COLUMNS
    )


def _compute_effects(sums: Column) -> dict[str, Column]:
    def snap_to_zero(effect: Column) -> Column:
        return when(F.abs(effect) >= _ZERO_TOLERANCE, effect).otherwise(0.0)

    n, n_total = col("n"), col("all.n")
    share, prior_share = (
        nvl(n[year] / n_total[year], lit(0.0)) for year in ("now", "prior")
    )
    mean, prior_mean = (sums["own"][year] / n[year] for year in ("now", "prior"))
    deviation = nvl(prior_mean, mean) - sums["all"]["prior"] / n_total["prior"]
    own_effect = snap_to_zero(share * (mean - prior_mean))
    mix_effect = snap_to_zero((share - prior_share) * deviation)
    return dict(
        zip(
            _METRIC_COLUMNS,
            (share, prior_share, mean, prior_mean, own_effect, mix_effect),
        )
    )
