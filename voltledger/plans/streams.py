"""Queries that run each streaming job on a replayed extract until all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltledger.plans.workspace import Workspace
from voltledger.schema import FEEDS
from voltledger.streaming.alerts import AnomalyAlerts
from voltledger.streaming.disagreements import FeedDisagreements
from voltledger.streaming.inbox import InboxWatcher
from voltledger.streaming.inputs import compute_batch_size
from voltledger.streaming.intake import IntakeMonitor
from voltledger.streaming.kpis import LiveKpis
from voltledger.streaming.live_table import LiveTable


def stream_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per distributor, month and indicator as files arrive in the inbox.

    Each file is read once, so the cost scales with new deliveries rather than the whole folder.
    """
    workspace = Workspace(spark, data_dir)
    files_per_batch = compute_batch_size(workspace.read("inbox_files").count())
    watcher = InboxWatcher(workspace.inbox(), workspace.path("job"), files_per_batch)
    totals = watcher.catch_up()
    workspace.findings.record("skipped_files", watcher.skipped())
    return totals


def stream_feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table incrementally from a stream of readings.

    The final table matches a batch load of all readings, regardless of arrival order.
    """
    workspace = Workspace(spark, data_dir)
    return LiveTable(
        workspace.stream("raw_readings", "received_at"), workspace.path("job")
    ).catch_up()


def stream_yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the yearly KPIs after each micro-batch of staged rows.

    A correction fully replaces the previous value, even if that value was the year's worst.
    """
    workspace = Workspace(spark, data_dir)
    return LiveKpis(
        workspace.stream("staged_months", "staged_id"), workspace.path("job")
    ).catch_up()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming value that is an outlier against its set's stored history.

    Redelivered rows do not trigger duplicate alerts.
    """
    workspace = Workspace(spark, data_dir)
    staged_stream = workspace.stream("staged_months", "staged_id")
    return AnomalyAlerts(
        staged_stream, workspace.read("set_months"), workspace.path("job")
    ).catch_up()


def stream_feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV and API readings with the same key but different values, at most 30 days apart.

    Within that window, a difference is more likely an error than a revision.
    """
    workspace = Workspace(spark, data_dir)
    raw_stream = workspace.stream("raw_readings", "received_at")
    csv_stream, api_stream = (raw_stream.filter(col("feed") == feed) for feed in FEEDS)
    return FeedDisagreements(csv_stream, api_stream, workspace.path("job")).catch_up()


def stream_intake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, dropped and overdue readings per feed and day after each micro-batch.

    The counts reveal feeds that are stalled, malformed or lagging.
    """
    workspace = Workspace(spark, data_dir)
    return IntakeMonitor(
        workspace.stream("raw_readings", "received_at"), workspace.path("job")
    ).catch_up()
