"""Scratch workspace for the tables of a single predefined query."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.scratch import new_scratch_path
from voltledger.sources.archive import unpack_inbox
from voltledger.sources.extracts import read_extract
from voltledger.sources.inbox import Inbox
from voltledger.storage.findings import Findings
from voltledger.storage.partitions import small_writers
from voltledger.storage.table import Table, fact_table
from voltledger.streaming.inputs import replay_as_stream


class Workspace:
    """A unique folder on shared storage for staging extracts in the layout that jobs expect."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark, "query")
        self.findings = Findings(spark, self.path("findings"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.folder}/{name}"

    def read(self, extract_name: str) -> DataFrame:
        """Read an extract as a batch DataFrame."""
        return read_extract(self.spark, self.data_dir, extract_name)

    def stream(self, extract_name: str, arrival_column: str) -> DataFrame:
        """Replay an extract as a stream of several micro-batches."""
        return replay_as_stream(
            self.read(extract_name), arrival_column, self.path(extract_name)
        )

    def inbox(self) -> Inbox:
        """Unpack the archived deliveries into an inbox folder."""
        return unpack_inbox(self.read("inbox_files"), self.path("inbox"))

    def new_table(self, file_format: str = "parquet") -> Table:
        """Return a handle to the workspace's fact table without writing any data."""
        return fact_table(self.spark, self.path("facts"), file_format)

    def loaded_table(self, file_format: str = "parquet") -> Table:
        """Return a fact table seeded with the monthly rows of an earlier load."""
        table = self.new_table(file_format)
        facts = self.read("set_months")
        with small_writers(self.spark, facts.count()):
            table.replace(facts)
        return table
