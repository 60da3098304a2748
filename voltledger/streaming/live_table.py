"""Streaming version of the fact table load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode_outer,
    inline,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from voltledger.operators.cleaning import clean_readings, has_pivot_key
from voltledger.operators.lookup import Lookup, join_lookup
from voltledger.operators.pivoting import fill_indicators, indicator_means
from voltledger.operators.precedence import (
    deduplicate_set_months,
    source_precedence_order,
)
from voltledger.operators.quality import (
    DEFAULT_RULES,
    ValidationRules,
    find_failure_cases,
)
from voltledger.schema import (
    FACT_COLUMNS,
    FACT_KEY,
    INDICATOR_COLUMNS,
    PARTITION_KEY,
    PIVOT_KEY,
)
from voltledger.scratch import materialize
from voltledger.storage.table import WITHDRAWN, Table, fact_table
from voltledger.streaming.job import BatchLog, StreamJob, read_or_empty

log = logging.getLogger(__name__)

_NAME_KEY = ["feed", "set_id"]


class LiveTable(StreamJob):
    """Keeps the fact table equal to a full load of all readings so far, excluding invalid rows.

    Spark's state store holds the running means of each pivoted row and emits the rows a batch
    updates. A row superseded by another source never regains precedence, so an updated row only
    needs comparing with the stored one. If the top-ranked row's values become invalid, they are
    nulled, but its key and source remain as a tombstone so superseded rows do not reappear.

    Each set's latest name and the partitions containing its months are stored in ``n_name_buckets``
    hash buckets. A batch reads only the buckets of its own sets, and only the partitions in which
    it changes a value or a name. The bucket count must not change during the lifetime of the job.
    """

    output_mode = "update"
    has_large_state = True

    def __init__(
        self,
        readings_df: DataFrame,
        folder: str,
        rules: ValidationRules = DEFAULT_RULES,
        n_name_buckets: int = 64,
    ):
        super().__init__(readings_df.sparkSession, folder)
        self.readings = readings_df
        self.rules = rules
        self.table = fact_table(self.spark, f"{folder}/facts")
        self._names = Table(self.spark, f"{folder}/names", ["bucket"])
        self._n_buckets = n_name_buckets
        self._failures = BatchLog(self.spark, f"{folder}/validation_failures")

    def changes(self) -> DataFrame:
        return (
            clean_readings(self.readings)
            .groupBy("feed", *PIVOT_KEY)
            .agg(
                *indicator_means(),
                max_by("set_name", "reading_id").alias("set_name"),
                F.max("reading_id").alias("reading_id"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.recover()
        self._names.recover()
        names_df = self._current_names(batch_df)
        updates_df = fill_indicators(batch_df.filter(has_pivot_key())).drop(
            "reading_id"
        )
        candidates_df = updates_df.withColumn("changed", lit(True))
        if self.table.exists():
            rename_partitions_df = names_df.filter("renamed").select(
                inline("partitions")
            )
            stored_df = self.table.read_partitions(
                updates_df.select(*PARTITION_KEY).union(rename_partitions_df)
            )
            stored_df = stored_df.select(
                *updates_df.columns, lit(False).alias("changed")
            )
            candidates_df = candidates_df.unionByName(stored_df)

        if n_failures := self._failures.append(
            self._new_failures(updates_df, candidates_df), batch_id
        ):
            log.warning("batch %d: %d validation failures", batch_id, n_failures)
        latest_names_df = names_df.filter("sighted").select(
            *_NAME_KEY, col("set_name").alias("latest")
        )
        facts_df = join_lookup(
            _select_latest_per_month(candidates_df),
            latest_names_df,
            _NAME_KEY,
            "left",
            even_keys=True,
        )
        facts_df = facts_df.withColumn("set_name", coalesce("latest", "set_name"))
        self.table.replace_partitions(
            self._withdraw_invalid(facts_df.select(*FACT_COLUMNS, "feed"))
        )
        # Write the names last so that a retried batch still detects the renames.
        self._names.replace_partitions(names_df.drop("sighted", "renamed"))

    def result(self) -> DataFrame:
        schema = self.changes().select(*FACT_COLUMNS, "feed").schema
        return read_or_empty(self.table, schema)

    def failures(self) -> DataFrame:
        """Return the validation failures of top-ranked rows, with the batch ID of each failure."""
        return self._failures.read(
            find_failure_cases(self.result(), FACT_KEY, self.rules).schema
        )

    def _current_names(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's updated name buckets.

        ``sighted`` flags the sets present in the batch, and ``renamed`` those whose name changed.
        """
        bucket = (
            pmod(xxhash64("set_id"), lit(self._n_buckets)).cast("int").alias("bucket")
        )
        partition = when(has_pivot_key(), struct(*PARTITION_KEY)).alias("partition")
        names_df = batch_df.select(
            bucket, *_NAME_KEY, "set_name", "reading_id", partition
        )
        names_df = names_df.withColumn("old", lit(None).cast("string"))
        if self._names.exists():
            stored_df = self._names.read_partitions(names_df).withColumns(
                {"partition": explode_outer("partitions"), "old": col("set_name")}
            )
            names_df = names_df.unionByName(stored_df.drop("partitions"))
        latest_name = max_by("set_name", "reading_id")
        return materialize(
            names_df.groupBy(*_NAME_KEY, "bucket").agg(
                latest_name.alias("set_name"),
                F.max("reading_id").alias("reading_id"),
                collect_set("partition").alias("partitions"),
                bool_or(isnull("old")).alias("sighted"),
                (latest_name != F.max("old")).alias("renamed"),
            )
        )

    def _new_failures(
        self, updates_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Return the validation failures of updated rows that survive deduplication.

        Only keys with an invalid update are checked.
        """
        invalid_keys = Lookup(updates_df.filter(~self.rules.passes()).select(*FACT_KEY))
        matched_df = invalid_keys.join_to(
            candidates_df, FACT_KEY, "left_semi", even_keys=True
        )
        deduplicated_df = _select_latest_per_month(
            matched_df.limit(0) if invalid_keys.is_empty else matched_df
        )
        return find_failure_cases(
            deduplicated_df.filter("changed"), FACT_KEY, self.rules
        )

    def _withdraw_invalid(self, facts_df: DataFrame) -> DataFrame:
        """Convert rows with invalid values to tombstones, and drop rows with an invalid key."""
        is_valid = self.rules.passes()
        masked_cols = {name: when(is_valid, col(name)) for name in INDICATOR_COLUMNS}
        output_df = facts_df.withColumns(masked_cols).filter(is_valid)
        return output_df.withColumn(WITHDRAWN, coalesce(*INDICATOR_COLUMNS).isNull())


def _select_latest_per_month(candidates_df: DataFrame) -> DataFrame:
    return deduplicate_set_months(
        candidates_df, [*source_precedence_order(), "changed"]
    )
