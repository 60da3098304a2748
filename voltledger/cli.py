"""Load, analyse and forecast power-outage indicators."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from voltledger.jobs.closing import close_month
from voltledger.jobs.load import run_load, verify_and_list
from voltledger.jobs.reports import REPORTS, read_report, refresh_reports
from voltledger.jobs.updates import upsert_deliveries
from voltledger.operators.percentiles import what_if_percentiles
from voltledger.operators.revisions import preview_changes
from voltledger.plans.catalog import discover_queries
from voltledger.schema import FEEDS, INDICATORS
from voltledger.session import build_session
from voltledger.settings import Settings, read_settings
from voltledger.sources.download import HttpPageFetcher, download_pages
from voltledger.sources.extracts import SCHEMAS
from voltledger.sources.inbox import Inbox
from voltledger.sources.pages import IncompleteFeed
from voltledger.storage.export import read_download_index, export_csv
from voltledger.storage.findings import Findings
from voltledger.storage.journal import read_journal
from voltledger.storage.table import Table, TableNotFound, fact_table
from voltledger.streaming.alerts import AnomalyAlerts
from voltledger.streaming.disagreements import FeedDisagreements
from voltledger.streaming.inbox import InboxWatcher
from voltledger.streaming.inputs import read_file_stream
from voltledger.streaming.intake import IntakeMonitor
from voltledger.streaming.job import StreamJob
from voltledger.streaming.kpis import LiveKpis
from voltledger.streaming.live_table import LiveTable

log = logging.getLogger(__name__)

OK, FAILED, NOT_PUBLISHED = 0, 1, 3

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("voltledger").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args)
    except (TableNotFound, IncompleteFeed) as problem:
        log.error("%s", problem)
        return FAILED


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load both feeds into the fact table, verify it, and list its distributors."""
    settings = read_settings(args.settings)
    table, findings = _open_table_and_findings(spark, settings)
    feeds = _feeds(spark, settings)
    options = asdict(settings.load)
    result = run_load(*feeds, table, findings, settings.rules, **options)
    _print_rows(verify_and_list(table).orderBy("list_no"), args)
    if result.published:
        return OK
    return NOT_PUBLISHED if table.exists() else FAILED


def close(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge both feeds into the fact table, and renew the reports of the distributors in them."""
    settings = read_settings(args.settings)
    table, findings = _open_table_and_findings(spark, settings)
    feeds = _feeds(spark, settings)
    options = asdict(settings.load)
    folder = settings.paths.reports
    touched = close_month(*feeds, table, findings, folder, settings.rules, **options)
    _print_rows(touched.entries.orderBy("distributor"), args)
    return NOT_PUBLISHED if touched.is_empty else OK


def journal(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the counts and outcome of every load, the newest first."""
    findings = Findings(spark, read_settings(args.settings).paths.findings)
    return _print_rows(read_journal(findings).orderBy(desc("run_no")), args)


def inbox_report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the inbox's files, those that would not be read first."""
    report = Inbox(spark, read_settings(args.settings).paths.inbox).report()
    return _print_rows(report.orderBy(col("status") == "read", "file_name"), args)


def merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge a Parquet folder of staged months into the fact table, after showing the changes."""
    settings = read_settings(args.settings)
    table, findings = _open_table_and_findings(spark, settings)
    staged = spark.read.schema(SCHEMAS["staged_months"]).parquet(args.staged)
    changes = preview_changes(table.read(), staged, settings.rules)
    _print_rows(changes.groupBy("change_kind").count().orderBy("change_kind"), args)
    if not args.dry_run:
        upsert_deliveries(table, staged, findings, settings.rules)
    return OK


def watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take in the inbox's new files and keep running totals."""
    inbox = Inbox(spark, read_settings(args.settings).paths.inbox)
    return _run_stream(InboxWatcher(inbox, args.folder), args)


def follow(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a continuous job on the Parquet files of readings or staged months in a folder."""
    settings = read_settings(args.settings)
    raw = read_file_stream(spark, args.source, SCHEMAS["raw_readings"])
    staged = read_file_stream(spark, args.source, SCHEMAS["staged_months"])
    feeds = [raw.filter(col("feed") == feed) for feed in FEEDS]
    table = _table(spark, settings)
    folder = args.folder
    rules = settings.rules
    jobs = {
        "table": lambda: LiveTable(raw, folder, rules),
        "intake": lambda: IntakeMonitor(raw, folder, rules),
        "disagreements": lambda: FeedDisagreements(*feeds, folder),
        "kpis": lambda: LiveKpis(staged, folder, rules),
        "alerts": lambda: AnomalyAlerts(staged, table.read(), folder, rules),
    }
    return _run_stream(jobs[args.job](), args)


def reports(spark: SparkSession, args: argparse.Namespace) -> int:
    """Recompute and store every report for all distributors."""
    settings = read_settings(args.settings)
    manifest = refresh_reports(_table(spark, settings), settings.paths.reports)
    sizes = manifest.groupBy("report_name").agg(F.sum("n_rows").alias("n_rows"))
    return _print_rows(sizes.orderBy("report_name"), args)


def show(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show a distributor's part of a report, by default for its first indicator and last year."""
    folder = read_settings(args.settings).paths.reports
    report, options = (
        read_report(spark, folder, name) for name in (args.report, "filter_options")
    )
    firsts = options.filter(
        (col("distributor") == args.distributor) & (col("list_no") == 1)
    )
    defaults = {} if args.all else dict(firsts.select("kind", "choice").collect())
    year = defaults.get("year") if args.year is None else args.year
    selection = {
        "distributor": args.distributor,
        "indicator": args.indicator or defaults.get("indicator"),
        "ref_year": year,
        "chosen_year": year,
        "side": args.side,
    }
    for name, wanted in selection.items():
        if wanted is not None and name in report.columns:
            report = report.filter(col(name) == wanted)
    rank = f"{args.side or 'worst'}_rank"
    places = ("kind", "list_no", rank, "rank_no", "history_year", "month_start")
    return _print_rows(
        report.orderBy(*[c for c in (*selection, *places) if c in report.columns]), args
    )


def what_if(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tell which share of a distributor's records lie below a value, by default their mean."""
    request = (1, None, args.distributor, args.indicator, None, args.value)
    selection = spark.createDataFrame([request], SCHEMAS["selections"])
    return _print_rows(
        what_if_percentiles(selection, _read_facts(spark, args)).drop("selection_id"),
        args,
    )


def export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the facts as CSV, with a folder per distributor, and list the files."""
    print(export_csv(_read_facts(spark, args), args.folder))
    return _print_rows(
        read_download_index(spark, args.folder).orderBy("distributor", "path"), args
    )


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query on a folder of Parquet extracts."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return _print_rows(result, args)
    result.write.parquet(args.output)
    return OK


def _read_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = _table(spark, read_settings(args.settings))
    return (
        table.read()
        if args.distributor is None
        else table.read(distributor=args.distributor)
    )


def _open_table_and_findings(
    spark: SparkSession, settings: Settings
) -> tuple[Table, Findings]:
    return _table(spark, settings), Findings(spark, settings.paths.findings)


def _table(spark: SparkSession, settings: Settings) -> Table:
    return fact_table(spark, settings.paths.table, settings.storage.table_format)


def _feeds(spark: SparkSession, settings: Settings) -> tuple[Inbox, DataFrame]:
    """The inbox, and the responses of a fresh download."""
    resources = spark.createDataFrame(
        [(resource_id, 0) for resource_id in settings.feed.resource_ids],
        "resource_id string, next_offset bigint",
    )
    fetch = HttpPageFetcher(settings.feed.url, settings.feed.timeout_seconds)
    return Inbox(spark, settings.paths.inbox), download_pages(
        resources, fetch, settings.paging
    )


def _run_stream(job: StreamJob, args: argparse.Namespace) -> int:
    if args.every:
        job.run(processingTime=args.every)
        return OK
    return _print_rows(job.catch_up(), args)


def _print_rows(rows: DataFrame, args: argparse.Namespace) -> int:
    rows.show(args.rows, truncate=False)
    return OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltledger", description=__doc__)
    parser.add_argument(
        "--settings", default="settings.toml", help="default: %(default)s"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: %(default)s)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, *positionals: str) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        command.set_defaults(run=run)
        for name in positionals:
            command.add_argument(name)
        return command

    add(load)
    add(close)
    add(journal)
    add(inbox_report)
    add(merge, "staged").add_argument(
        "--dry-run", action="store_true", help="write nothing"
    )
    following = add(follow)
    following.add_argument(
        "job", choices=["table", "intake", "disagreements", "kpis", "alerts"]
    )
    following.add_argument("source")
    for stream in (add(watch), following):
        stream.add_argument(
            "folder", help="where the job keeps its tables and its checkpoint"
        )
        stream.add_argument(
            "--every", help='such as "5 minutes"; default: catch up and stop'
        )
    add(reports)
    showing = add(show)
    showing.add_argument("report", choices=[*REPORTS, "worst_and_best_sets"])
    showing.add_argument("distributor")
    showing.add_argument(
        "--side", choices=["worst", "best"], help="the end of the ranking to show"
    )
    showing.add_argument(
        "--all", action="store_true", help="apply no default indicator or year"
    )
    showing.add_argument("--indicator", choices=INDICATORS)
    showing.add_argument("--year", type=int)
    asking = add(what_if, "distributor")
    asking.add_argument("--indicator", choices=INDICATORS)
    asking.add_argument("--value", type=float)
    add(export, "folder").add_argument("--distributor", help="default: all")
    querying = add(query)
    querying.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser
