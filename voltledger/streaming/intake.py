"""Daily ingestion health metrics for each feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from voltledger.functions.dates import (
    to_month_number,
    date_to_month_number,
    to_utc_date,
)
from voltledger.operators.cleaning import cast_readings
from voltledger.operators.quality import DEFAULT_RULES, ValidationRules
from voltledger.storage.table import Table
from voltledger.streaming.job import StreamJob, read_or_empty

# For example, a January reading is overdue if received on or after April 1.
OVERDUE_AFTER_MONTHS = 3
_DAY_KEY = ("feed", "received_day")


def daily_intake(
    raw_df: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Count received, dropped and overdue readings per feed and UTC day (batch or streaming)."""
    reporting_month = when(
        col("ref_year").between(*rules.year_range), to_month_number()
    )
    delay_months = date_to_month_number(col("received_day")) - reporting_month
    return (
        cast_readings(raw_df)
        .withColumn("received_day", to_utc_date("received_at"))
        .groupBy(*_DAY_KEY)
        .agg(
            count("*").alias("n_readings"),
            count_if(~col("complete")).alias("n_dropped"),
            count_if(col("complete") & (delay_months >= OVERDUE_AFTER_MONTHS)).alias(
                "n_overdue"
            ),
            F.max("received_at").alias("last_received_at"),
        )
    )


class IntakeMonitor(StreamJob):
    """Maintains :func:`daily_intake`. State is one row per feed and day, so it is never evicted."""

    output_mode = "update"

    def __init__(
        self,
        readings_df: DataFrame,
        folder: str,
        rules: ValidationRules = DEFAULT_RULES,
    ):
        super().__init__(readings_df.sparkSession, folder)
        self._days = daily_intake(readings_df, rules)
        self._table = Table(self.spark, f"{folder}/daily_intake", ["feed"])

    def changes(self) -> DataFrame:
        return self._days

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, _DAY_KEY)

    def result(self) -> DataFrame:
        return read_or_empty(self._table, self._days.schema)
