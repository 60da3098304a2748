"""Data quality findings for job operators: skipped files, rule violations, incomplete feeds."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from voltledger.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Findings:
    """A directory with one table per finding type. All rows are stored; only counts are logged.

    ``counts`` collects those counts, plus any metrics that pipeline steps add for the run journal.
    """

    spark: SparkSession
    folder: str
    counts: dict[str, int] = field(default_factory=dict)

    def record(self, finding_type: str, findings_df: DataFrame) -> int:
        """Replace the stored findings of one type, even with zero rows; return the row count."""
        table = self._table(finding_type)
        observation = Observation()
        table.replace(findings_df.observe(observation, count("*").alias("n_rows")))
        n_rows = self.counts[finding_type] = observation.get["n_rows"]
        if n_rows:
            log.warning(
                "%s: %d, listed in %s",
                finding_type.replace("_", " "),
                n_rows,
                table.location(),
            )
        return n_rows

    def read(self, finding_type: str) -> DataFrame:
        """Read the most recently recorded findings of the given type."""
        return self._table(finding_type).read()

    def _table(self, finding_type: str) -> Table:
        return Table(self.spark, f"{self.folder}/{finding_type}")
