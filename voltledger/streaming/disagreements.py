"""Detection of conflicting readings between the CSV and API feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
    xxhash64,
)

from voltledger.operators.cleaning import clean_readings
from voltledger.operators.lookup import join_lookup
from voltledger.schema import FACT_KEY
from voltledger.scratch import materialize
from voltledger.streaming.job import BatchLog, StreamJob

_MEASUREMENT_KEY = [*FACT_KEY, "indicator"]
_BUCKET_COLUMNS = ("value", "period", "is_new")
# Shorter periods would only create more partition directories in the log.
_MIN_LOG_PERIOD = timedelta(days=30) // timedelta(microseconds=1)


class FeedDisagreements(StreamJob):
    """Reports pairs of CSV and API readings that have different values for the same measurement.

    Readings can arrive arbitrarily late, so a stream-stream join could never evict state. Instead,
    readings go to a log partitioned by period, and each batch reads back only its own and adjacent
    periods. A pair is reported by the batch in which its second reading arrives.
    """

    def __init__(
        self,
        csv_df: DataFrame,
        api_df: DataFrame,
        folder: str,
        max_gap: timedelta = timedelta(days=30),
    ):
        super().__init__(csv_df.sparkSession, folder)
        self._feeds = csv_df.withColumn("feed", lit("csv")), api_df.withColumn(
            "feed", lit("api")
        )
        self._reach = max_gap // timedelta(microseconds=1)
        self._readings = BatchLog(
            self.spark, f"{folder}/readings", section="log_period"
        )
        self._pairs = BatchLog(self.spark, f"{folder}/disagreements")

    def changes(self) -> DataFrame:
        cleaned_df = clean_readings(DataFrame.unionByName(*self._feeds)).dropna(
            subset=_MEASUREMENT_KEY
        )
        time_us = unix_micros("received_at").alias("time")
        return cleaned_df.select(
            "feed", "reading_id", *_MEASUREMENT_KEY, "value", time_us
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        period = floor(col("time") / (max(self._reach, _MIN_LOG_PERIOD) + 1))
        readings_df = batch_df.withColumn("log_period", period).dropna(subset="time")
        # Safe to collect: the number of periods is bounded by the date range.
        periods = [
            row.log_period
            for row in readings_df.select("log_period").distinct().collect()
        ]
        if not periods:
            return
        self._readings.append(readings_df, batch_id)
        periods_to_read = {
            period + offset for period in periods for offset in (-1, 0, 1)
        }
        candidates_df = self._readings.read_sections(
            readings_df.schema, periods_to_read
        )
        candidates_df = candidates_df.withColumn("is_new", col("batch_id") == batch_id)
        self._pairs.append(find_new_disagreements(candidates_df, self._reach), batch_id)

    def result(self) -> DataFrame:
        readings_df = self.changes()
        prefixed_cols = {
            f"{feed}_{name}": col(name)
            for feed in ("csv", "api")
            for name in ("reading_id", "value")
        }
        schema = _select_pair_columns(readings_df.withColumns(prefixed_cols)).schema
        return self._pairs.read(schema).drop("batch_id")


def find_new_disagreements(readings_df: DataFrame, max_gap_us: int) -> DataFrame:
    """Return conflicting pairs at most ``max_gap_us`` apart where either reading ``is_new``.

    Readings with the same value are first grouped into time buckets of width ``max_gap_us``. Only
    conflicting buckets are joined back to their readings, so a measurement that both feeds repeat
    a million times with the same value costs a single comparison.
    """
    period = floor(col("time") / (max_gap_us + 1))
    candidates_df = materialize(
        _filter_conflict_candidates(readings_df).withColumn("period", period)
    )
    buckets_df = candidates_df.groupBy("feed", *_MEASUREMENT_KEY, *_BUCKET_COLUMNS).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    candidate_periods = explode(sequence(col("csv_period") - 1, col("csv_period") + 1))
    csv_buckets_df = _select_feed_with_prefix(buckets_df, "csv").withColumn(
        "api_period", candidate_periods
    )
    conflicts_df = (
        join_lookup(
            csv_buckets_df,
            _select_feed_with_prefix(buckets_df, "api"),
            [*_MEASUREMENT_KEY, "api_period"],
        )
        .filter(col("csv_value") != col("api_value"))
        .filter(col("csv_is_new") | col("api_is_new"))
        .filter(_overlaps_api_bucket("csv_first", "csv_last", max_gap_us))
    )
    csv_bucket_key = [*_MEASUREMENT_KEY, *[f"csv_{name}" for name in _BUCKET_COLUMNS]]
    api_bucket_key = [*_MEASUREMENT_KEY, *[f"api_{name}" for name in _BUCKET_COLUMNS]]
    csv_conflicts_df = join_lookup(
        _select_feed_with_prefix(candidates_df, "csv"), conflicts_df, csv_bucket_key
    ).filter(_overlaps_api_bucket("csv_time", "csv_time", max_gap_us))
    pairs_df = join_lookup(
        _select_feed_with_prefix(candidates_df, "api"), csv_conflicts_df, api_bucket_key
    )
    return _select_pair_columns(
        pairs_df.filter(F.abs(col("csv_time") - col("api_time")) <= max_gap_us)
    )


def _filter_conflict_candidates(readings_df: DataFrame) -> DataFrame:
    """Keep readings whose measurement is in both feeds, with differing values and a new reading."""
    in_both_feeds = bool_or(col("feed") == "csv") & bool_or(col("feed") == "api")
    is_candidate = in_both_feeds & (F.min("value") < F.max("value")) & bool_or("is_new")
    # Hash collisions only add a few false positives, which the exact comparison filters out.
    hashed_df = readings_df.withColumn("figure", xxhash64(*_MEASUREMENT_KEY))
    candidate_keys_df = (
        hashed_df.groupBy("figure")
        .agg(is_candidate.alias("contested"))
        .filter("contested")
    )
    return join_lookup(hashed_df, candidate_keys_df, ["figure"], "left_semi").drop(
        "figure"
    )


def _select_feed_with_prefix(df: DataFrame, feed: str) -> DataFrame:
    """Select one feed's rows and prefix every non-key column with the feed name."""
    renames = {
        name: f"{feed}_{name}" for name in df.columns if name not in _MEASUREMENT_KEY
    }
    return df.filter(col("feed") == feed).drop("feed").withColumnsRenamed(renames)


def _overlaps_api_bucket(start_col: str, end_col: str, max_gap_us: int) -> Column:
    """Check whether a time range is within ``max_gap_us`` of the API bucket's time range."""
    return (col(start_col) <= col("api_last") + max_gap_us) & (
        col(end_col) >= col("api_first") - max_gap_us
    )


def _select_pair_columns(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(
        "csv_reading_id", "api_reading_id", *_MEASUREMENT_KEY, "csv_value", "api_value"
    )
