"""Yearly KPIs over a stream of monthly rows and their corrections."""

from pyspark.sql import DataFrame

from voltledger.jobs.updates import kpi_table
from voltledger.operators.kpis import yearly_kpis
from voltledger.operators.precedence import (
    DELIVERY_ORDER,
    newest_of,
    filter_valid_deliveries,
)
from voltledger.operators.quality import DEFAULT_RULES, ValidationRules
from voltledger.schema import FACT_KEY, INDICATOR_COLUMNS, PARTITION_KEY
from voltledger.scratch import materialize
from voltledger.storage.table import fact_table
from voltledger.streaming.job import StreamJob, read_or_empty


class LiveKpis(StreamJob):
    """Maintains the latest row for each set and month, and the KPIs derived from those rows.

    A correction can lower a maximum, which a running aggregate cannot retract. Each batch therefore
    recomputes the affected distributor and year partitions from their current rows.
    """

    def __init__(
        self, staged_df: DataFrame, folder: str, rules: ValidationRules = DEFAULT_RULES
    ):
        super().__init__(staged_df.sparkSession, folder)
        self.staged = staged_df
        self.rules = rules
        self._current = fact_table(self.spark, f"{folder}/current_rows")
        self._kpis = kpi_table(self.spark, f"{folder}/kpis")

    def changes(self) -> DataFrame:
        valid_df = filter_valid_deliveries(self.staged, self.rules)
        return valid_df.select(*FACT_KEY, *INDICATOR_COLUMNS, *DELIVERY_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.merge(batch_df, newest_of)
        kpis_df = materialize(yearly_kpis(self._current.read_partitions(batch_df)))
        self._kpis.upsert(kpis_df, PARTITION_KEY)

    def result(self) -> DataFrame:
        return read_or_empty(self._kpis, yearly_kpis(self.changes()).schema)
