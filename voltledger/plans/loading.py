"""Queries that ingest the CSV inbox and the paginated API feed into the fact table."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voltledger.jobs import load
from voltledger.jobs.landing import append_new_records
from voltledger.jobs.updates import partition_totals
from voltledger.operators import audits
from voltledger.operators.cleaning import clean_readings
from voltledger.operators.pivoting import standardize
from voltledger.operators.quality import ValidationRules
from voltledger.plans.workspace import Workspace
from voltledger.schema import FACT_COLUMNS
from voltledger.scratch import materialize
from voltledger.sources import archive, pages
from voltledger.sources.extracts import read_extract
from voltledger.sources.inbox import Inbox
from voltledger.storage.folders import Folder
from voltledger.storage.journal import read_journal
from voltledger.storage.table import Table


def read_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of all readable inbox files as eight string fields.

    Column order varies by sender, so fields are matched by header name. A row with more fields
    than the header marks the whole file as malformed, and the file is skipped and recorded.
    """
    workspace = Workspace(spark, data_dir)
    return workspace.inbox().read(workspace.findings)


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each inbox file's ingestion status, size, row counts and missing columns.

    Check this first when a delivery appears to be missing.
    """
    return archive.build_archive_report(read_extract(spark, data_dir, "inbox_files"))


def resent_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each inbox file that an earlier file already delivered.

    Duplicates are averaged, so a resent file carries twice the weight of a correction.
    """
    return audits.resent_figures(clean_readings(read_csv_folder(spark, data_dir)))


def api_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API resource's attempts, failures, first missing offset and completeness.

    An interrupted download looks the same as a short one. Only an empty page at the first missing
    offset confirms that no records remain.
    """
    responses = read_extract(spark, data_dir, "api_pages")
    return pages.feed_report(materialize(pages.page_sizes(responses)))


def land_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append API records to a landing folder, deduplicated by offset, and return its contents.

    Retried and overlapping pages would otherwise be double-counted in the means. Records after an
    offset gap are deferred until the gap is filled.
    """
    workspace = Workspace(spark, data_dir)
    return append_new_records(
        workspace.read("api_pages"), workspace.path("records"), workspace.findings
    )


def load_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the CSV inbox as wide rows, one per distributor, tax id, set and month.

    The rows are not yet merged or validated, so they reflect the source files.
    """
    workspace = Workspace(spark, data_dir)
    cleaned = load.file_readings(workspace.inbox(), workspace.findings)
    return standardize(cleaned, load.INPUT_ORDER).drop("feed")


def load_api_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the API feed as wide rows, one per distributor, tax id, set and month.

    The rows are not yet merged or validated, so they reflect the API responses.
    """
    workspace = Workspace(spark, data_dir)
    cleaned = load.page_readings(workspace.read("api_pages"), workspace.findings)
    return standardize(cleaned, load.INPUT_ORDER).drop("feed")


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and validate both feeds, then write them to the fact table.

    A single invalid row blocks the entire load. In that case the rejected rows are returned for
    inspection, with ``published`` set to false.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.new_table()
    result = load.run_load(
        workspace.inbox(), workspace.read("api_pages"), table, workspace.findings
    )
    facts = table.read() if result.published else result.rows
    return facts.select(*FACT_COLUMNS, "feed", lit(result.published).alias("published"))


def load_verify_and_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into an empty location, then read the table back and list its distributors.

    The check is independent of the result reported by the load. If there is no committed table,
    a single ``no_table`` row is returned.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.new_table()
    load.run_load(
        workspace.inbox(), workspace.read("api_pages"), table, workspace.findings
    )
    return load.verify_and_list(table)


def reload_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load failure and restart, returning the partition totals after each phase.

    Readers must see exactly the old table in the first phase and exactly the new one in the second.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.loaded_table()
    inbox = workspace.inbox()
    responses = workspace.read("api_pages")

    def snapshot_totals(phase: str) -> DataFrame:
        return materialize(
            partition_totals(table.read()).select(lit(phase).alias("phase"), "*")
        )

    with suppress(_SimulatedFailure):
        failing_table = _FailBeforeCommitTable(spark, table.path, table.partition_by)
        load.run_load(inbox, responses, failing_table, workspace.findings)
    totals_after_failure = snapshot_totals("after_stop")
    load.run_load(inbox, responses, table, workspace.findings)
    return totals_after_failure.unionByName(snapshot_totals("after_restart"))


def load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four loads and return the load journal.

    The runs use CSV only, both feeds, API only with 2024 as the last valid year, and no input.
    Rejected and empty runs leave the table unchanged, so they appear only in the journal.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.new_table()
    inbox = workspace.inbox()
    responses = workspace.read("api_pages")
    empty_inbox = Inbox(spark, workspace.path("no_files"))
    empty_responses = responses.limit(0)
    load.run_load(inbox, empty_responses, table, workspace.findings)
    load.run_load(inbox, responses, table, workspace.findings)
    load.run_load(
        empty_inbox,
        responses,
        table,
        workspace.findings,
        ValidationRules(year_range=(2000, 2024)),
    )
    load.run_load(empty_inbox, empty_responses, table, workspace.findings)
    return read_journal(workspace.findings).drop("finished_at")


class _SimulatedFailure(Exception):
    """Failure injected into a load to test recovery."""


class _FailBeforeCommitTable(Table):
    """Table that fails after all data is written but before the version is committed."""

    def publish(self, version: Folder) -> None:
        raise _SimulatedFailure(version.path)
