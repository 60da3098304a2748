"""Anomaly alerts for incoming monthly rows that deviate from their set's historical baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voltledger.functions.scores import ANOMALY_THRESHOLD
from voltledger.operators.anomalies import (
    SCORE_COLUMNS,
    anomalies,
    score_rows,
    wide_baselines,
)
from voltledger.operators.lookup import Lookup
from voltledger.operators.precedence import filter_valid_deliveries
from voltledger.operators.quality import DEFAULT_RULES, ValidationRules
from voltledger.schema import FACT_KEY, INDICATOR_COLUMNS, SET_KEY
from voltledger.session import create_empty_df
from voltledger.streaming.job import BatchLog, StreamJob


class AnomalyAlerts(StreamJob):
    """Scores each valid staged row against baselines that are fixed when the job is created.

    The alert table is the job's only state and is used to deduplicate alerts across batches.
    """

    def __init__(
        self,
        staged_df: DataFrame,
        facts_df: DataFrame,
        folder: str,
        rules: ValidationRules = DEFAULT_RULES,
        threshold: float = ANOMALY_THRESHOLD,
    ):
        super().__init__(staged_df.sparkSession, folder)
        self._valid = filter_valid_deliveries(staged_df, rules)
        self._threshold = threshold
        self._baselines = Lookup(wide_baselines(facts_df))
        self._alerts = BatchLog(self.spark, f"{folder}/alerts")

    def changes(self) -> DataFrame:
        return self._valid.select("staged_id", *FACT_KEY, *INDICATOR_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = self._alerts_for(batch_df.distinct())
        # IDs increase in arrival order, so a range filter lets the scan skip most older alerts.
        in_range = col("staged_id").between(
            *batch_df.agg(F.min("staged_id"), F.max("staged_id")).first()
        )
        previous_df = self._alerts.read(alerts_df.schema).filter(
            in_range & (col("batch_id") < batch_id)
        )
        self._alerts.append(
            alerts_df.join(previous_df, "staged_id", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        schema = self._alerts_for(
            create_empty_df(self.spark, self.changes().schema)
        ).schema
        return self._alerts.read(schema).drop("batch_id")

    def _alerts_for(self, df: DataFrame) -> DataFrame:
        scored_df = score_rows(
            self._baselines.join_to(df, SET_KEY), ["staged_id", *FACT_KEY]
        )
        alerts_df = anomalies(scored_df, self._threshold)
        return alerts_df.select("staged_id", "indicator", *FACT_KEY, *SCORE_COLUMNS)
