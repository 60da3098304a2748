"""Queries that validate incremental deliveries of wide rows and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.jobs import updates
from voltledger.operators import precedence, restatements, revisions
from voltledger.operators.kpis import yearly_kpis
from voltledger.operators.quality import DEFAULT_RULES, ValidationRules
from voltledger.plans.workspace import Workspace
from voltledger.schema import FACT_COLUMNS
from voltledger.sources.extracts import read_extract
from voltledger.storage.table import store


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows to one per set and month, and count the rows each one replaced.

    The API feed takes precedence over files. Ties go to the highest tax id, then the latest arrival.
    """
    staged = read_extract(spark, data_dir, "staged_months")
    return precedence.merge_staged_sources(
        staged.select("staged_id", "feed", *FACT_COLUMNS)
    )


def validation_failures(
    spark: SparkSession, data_dir: str, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per staged row and failed validation rule, with the invalid value.

    Reporting every failure lets the sender fix a delivery in a single pass.
    """
    failures = updates.staged_failures(
        read_extract(spark, data_dir, "staged_months"), rules
    )
    return failures.select(
        "staged_id", "column_name", "load_id", "check_name", "failure_value"
    )


def publish_valid_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from fully valid deliveries and store each delivery's validation result.

    A delivery with any invalid row is rejected in full, without blocking the others.
    """
    workspace = Workspace(spark, data_dir)
    staged = workspace.read("staged_months")
    load_results = updates.publish_valid_loads(
        staged, workspace.new_table(), workspace.findings
    )
    return store(load_results, workspace.path("verdicts"))


def upsert_staged_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged rows into a stored table and return its contents.

    Only the affected partitions are rewritten. ``staged_id`` traces each changed row to its
    delivery.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.loaded_table()
    updates.upsert_deliveries(
        table, workspace.read("staged_months"), workspace.findings
    )
    return table.packed().read().select(*FACT_COLUMNS, "staged_id")


def change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest valid staged rows as insert, update or unchanged, listing changed columns.

    This is a dry run that writes nothing, so a delivery can be reviewed before it is merged.
    """
    facts = read_extract(spark, data_dir, "set_months")
    return revisions.preview_changes(
        facts, read_extract(spark, data_dir, "staged_months")
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 history of each set and month, with a validity interval per version.

    This allows past reports to be reproduced with the values known at the time.
    """
    workspace = Workspace(spark, data_dir)
    history = revisions.build_revision_history(
        workspace.read("set_months"), workspace.read("staged_months")
    )
    return store(history, workspace.path("history"), ["ref_year"])


def refresh_touched_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the yearly KPIs, then incrementally refresh distributors and years with new deliveries.

    The result matches a full recomputation, but only the affected rows are processed.
    """
    workspace = Workspace(spark, data_dir)
    facts = workspace.read("set_months")
    kpi_table = updates.kpi_table(spark, workspace.path("kpis"))
    kpi_table.replace(yearly_kpis(facts))
    return updates.refresh_kpis(kpi_table, facts, workspace.read("staged_months"))


def selections_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time KPIs for each logged selection, along with the current mean.

    This distinguishes decisions based on data that was later corrected from wrong decisions.
    """
    extract_names = ("set_months", "staged_months", "selections")
    facts, staged, selections = (
        read_extract(spark, data_dir, name) for name in extract_names
    )
    return restatements.selections_as_of(
        selections, revisions.build_revision_history(facts, staged)
    )
