"""Queries for set and distributor rankings and their changes over time."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.jobs import reports
from voltledger.operators import rankings
from voltledger.plans.workspace import Workspace
from voltledger.scratch import materialize
from voltledger.sources.extracts import read_extract


def set_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the set analysis reports: ranking, worst and best lists, anomalies and histories.

    Return the ranking, with each entry's worst rank, best rank and number of anomalous months.
    """
    workspace = Workspace(spark, data_dir)
    analysis = reports.analyse_sets(workspace.read("set_months"))
    return reports.store_reports(analysis, workspace.path("reports"))[
        "set_analysis_report"
    ]


def worst_and_best_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 worst and 20 best sets in each distributor's yearly ranking.

    Sets that reported nothing have a mean of 0 and so appear among the best.
    """
    return rankings.worst_and_best_sets(_load_set_means(spark, data_dir))


def extreme_set_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly means of each set that ranked worst or best in a given year.

    This shows whether that year was typical of the set or an outlier.
    """
    return rankings.extreme_set_history(materialize(_load_set_means(spark, data_dir)))


def chronic_worst_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more years in which a set was on its distributor's worst list.

    One bad year may be due to weather; a streak suggests a weak network.
    """
    return rankings.chronic_worst_sets(_load_set_means(spark, data_dir))


def national_set_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sets across all distributors per indicator and year, with percentiles.

    The worst set of a good distributor may still outperform most sets nationwide.
    """
    return rankings.national_set_ranking(_load_set_means(spark, data_dir))


def set_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's rank within its distributor alongside its prior-year rank.

    Sets are joined by ID, so a renamed set keeps its history.
    """
    return rankings.set_rank_movement(read_extract(spark, data_dir, "set_months"))


def distributor_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distributors per indicator and year, worst first, with the prior-year mean and rank.

    ``n_sets`` is the number of sets that contribute to each mean.
    """
    return rankings.distributor_league(read_extract(spark, data_dir, "set_months"))


def _load_set_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.set_means(read_extract(spark, data_dir, "set_months"))
