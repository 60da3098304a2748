"""Queries for per-set baselines and monthly anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.operators import anomalies
from voltledger.sources.extracts import read_extract


def set_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each set's baseline: the mean and sample standard deviation over all its months.

    A set that changed distributor has a separate baseline for each one.
    """
    return anomalies.set_baselines(read_extract(spark, data_dir, "set_months"))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each set's mean and standard deviation after iteratively removing outliers.

    A single storm can inflate the unclipped standard deviation enough to mask smaller anomalies.
    """
    return anomalies.clipped_baselines(read_extract(spark, data_dir, "set_months"))


def set_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months more than 2.5 standard deviations from their set's mean, worst first.

    Each month is included in its own baseline, so a set needs nine months before any is flagged.
    """
    return anomalies.set_anomalies(read_extract(spark, data_dir, "set_months"))


def anomalies_against_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months that are anomalous against a baseline of at least twelve prior months.

    Later months never change an earlier result, so there is no look-ahead bias.
    """
    return anomalies.anomalies_against_past(read_extract(spark, data_dir, "set_months"))


def widespread_anomaly_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months in which two or more of a distributor's sets had anomalously high values.

    A shared cause, such as a storm, needs a different response than a local fault.
    """
    return anomalies.widespread_anomaly_months(
        read_extract(spark, data_dir, "set_months")
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets with a sustained level shift in either direction, and the month it occurred.

    A shift inflates the set's standard deviation, so no individual month may look anomalous.
    """
    return anomalies.level_shifts(read_extract(spark, data_dir, "set_months"))
