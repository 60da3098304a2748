"""Queries for KPIs, analyst selections and what-if percentiles."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.operators import attribution, choices, consumers, kpis, percentiles
from voltledger.plans.workspace import Workspace
from voltledger.sources.extracts import read_extract
from voltledger.storage.table import store


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, worst and best monthly value per distributor, indicator and year.

    These are the headline KPIs. The best value excludes zeros, which may only mean "not
    reported".
    """
    return kpis.overview(read_extract(spark, data_dir, "set_months"))


def annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's yearly means and the change from the previous calendar year.

    A positive change means that service got worse.
    """
    return kpis.annual_trend(read_extract(spark, data_dir, "set_months"))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs with subtotals by distributor and by year, and a grand total.

    Every level is computed from the monthly rows, so small distributors do not distort the totals.
    """
    return kpis.kpi_rollup(read_extract(spark, data_dir, "set_months"))


def restoration_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean outage duration in hours per distributor and year.

    This distinguishes slow repairs from frequent faults, which DEC alone cannot do.
    """
    return kpis.restoration_times(read_extract(spark, data_dir, "set_months"))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's indicator and year filter options, numbered with the default first.

    Indicators that a distributor never reported are excluded, as they would show only zeros.
    """
    return choices.filter_options(read_extract(spark, data_dir, "set_months"))


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for each logged selection, or the reason they are unavailable.

    An unspecified indicator or year falls back to the distributor's default filter option.
    """
    selections = read_extract(spark, data_dir, "selections")
    return choices.selection_kpis(
        selections, read_extract(spark, data_dir, "set_months")
    )


def what_if_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact percentage of the distributor's records below each requested value.

    This shows how typical a value would be. Requests without a value default to the all-time
    mean.
    """
    selections = read_extract(spark, data_dir, "selections")
    return percentiles.what_if_percentiles(
        selections, read_extract(spark, data_dir, "set_months")
    )


def record_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact percentage of the distributor's records below each stored value.

    This puts distributors with very different outage levels on a common scale.
    """
    return percentiles.record_percentiles(read_extract(spark, data_dir, "set_months"))


def approx_what_if_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate what-if percentiles to within 0.3 points from a stored summary of each series.

    The summaries do not grow with the fact table and can serve new requests without scanning it.
    """
    workspace = Workspace(spark, data_dir)
    summaries = percentiles.summarize_histories(workspace.read("set_months"))
    stored_summaries = store(summaries, workspace.path("summaries"))
    return percentiles.estimate_percentiles(
        workspace.read("selections"), stored_summaries
    )


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate indicator values at six standard percentiles, per distributor and nationwide.

    This translates a target such as "best quartile" into a numeric threshold.
    """
    return percentiles.estimate_indicator_quantiles(
        read_extract(spark, data_dir, "set_months")
    )


def kpi_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's contribution to the change in its distributor's yearly mean.

    A mean can fall just because a poorly performing set stopped reporting; see ``mix_effect``.
    """
    return attribution.kpi_change_drivers(read_extract(spark, data_dir, "set_months"))


def consumer_weighted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly means of the stored facts, weighting each set by its last known consumer count.

    Compare ``n_weighted`` with ``n_rows`` to see how many of the year's rows had a count available.
    """
    consumer_counts = read_extract(spark, data_dir, "consumer_counts")
    facts_with_counts = consumers.with_consumer_counts(
        read_extract(spark, data_dir, "set_months"), consumer_counts
    )
    return kpis.weighted_means(facts_with_counts, "n_consumers")
