"""Queries on distributor and set history: time series, trends, gaps, identities and peer groups."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.operators import copies, coverage, identity, peers, series
from voltledger.sources.extracts import read_extract


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's mean across sets for every calendar month of its history.

    Missing months are imputed with the series mean, because forecasting needs a continuous series.
    """
    return series.monthly_series(read_extract(spark, data_dir, "set_months"))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series of at least two years into trend, seasonal and remainder components.

    This separates real deterioration from the normal effect of the storm season.
    """
    return series.seasonal_decomposition(monthly_series(spark, data_dir))


def trailing_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling twelve-month mean of each indicator for every set and month.

    Each window spans all seasons, so sets can be compared at any time of year.
    """
    return series.trailing_year_means(read_extract(spark, data_dir, "set_months"))


def set_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's regression slope per year, for sets with at least 24 months of data.

    This identifies deteriorating sets before they rank among the worst.
    """
    return series.set_trends(read_extract(spark, data_dir, "set_months"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each set's monthly reports and count the months missing distributor-wide.

    A distributor-wide gap suggests a missing delivery rather than a problem with the set.
    """
    return coverage.reporting_gaps(read_extract(spark, data_dir, "set_months"))


def set_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each set's distributor, tax id and name were unchanged.

    Rankings group by name and baselines by distributor, so any change can split a set's data.
    """
    return identity.set_identity_history(read_extract(spark, data_dir, "set_months"))


def distributor_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group distributor names into connected components linked by shared tax ids or sets.

    Names are stored as received, so one company's history can span several names.
    """
    return identity.distributor_lineage(read_extract(spark, data_dir, "set_months"))


def seasonal_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sets into four groups with similar seasonal outage profiles.

    Profiles are normalized by each set's own level, so clusters reflect seasonality, not magnitude.
    """
    return peers.seasonal_peer_groups(read_extract(spark, data_dir, "set_months"))


def copied_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sets with identical, non-constant values for at least six consecutive months.

    Real outage data never matches that closely, so a report was copied or a set is double-counted.
    """
    return copies.copied_figures(read_extract(spark, data_dir, "set_months"))
