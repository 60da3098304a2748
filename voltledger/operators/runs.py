"""Collapse an ordered history into runs of unchanged state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from voltledger.operators.group_sizes import repartition_by_group
from voltledger.scratch import materialize


def collapse_runs(
    rows: DataFrame,
    key: Sequence[str],
    position: Column,
    state: Sequence[str],
    period: Column,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state`` columns into one row per run.

    ``position`` orders a key's rows and must be unique within the key. ``period`` must be non-null
    and non-decreasing in ``position``, such as its year. Runs are computed per key and period, then
    merged across period boundaries, so a skewed key is spread over multiple tasks.
    ``rows`` is counted to size these tasks, so it should be a scan or a checkpoint.

    Returns the key, the state, a 1-based ``run_no``, ``n_rows``, and the positions ``run_first``,
    ``run_last`` and ``run_next`` (the start of the next run, if any).
    """
    partition_cols = [*key, "_period"]
    window = Window.partitionBy(*partition_cols).orderBy("_position")
    state_changed = ~col("_state").eqNullSafe(lag("_state").over(window))
    projected = rows.select(
        *key,
        period.alias("_period"),
        position.alias("_position"),
        struct(*state).alias("_state"),
    )
    partial_runs = materialize(
        repartition_by_group(projected, partition_cols)
        .withColumns(
            {
                "_changed": state_changed.cast("int"),
                "_next": lead("_position").over(window),
            }
        )
        .withColumn("_piece", F.sum("_changed").over(window))
        .groupBy(*partition_cols, "_piece", "_state")
        .agg(
            count("*").alias("n_rows"),
            F.min("_position").alias("run_first"),
            F.max("_position").alias("run_last"),
            max_by("_next", "_position").alias("_next"),
        )
    )
    run_no = (col("_shift") + col("_piece")).cast("int")
    return (
        partial_runs.join(
            _compute_period_boundaries(partial_runs, key), partition_cols, "left"
        )
        .groupBy(*key, run_no.alias("run_no"), "_state")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("run_first").alias("run_first"),
            F.max("run_last").alias("run_last"),
            max_by(coalesce("_next", "_next_period"), "_period").alias("run_next"),
        )
        .select(
            *key, "_state.*", "run_no", "n_rows", "run_first", "run_last", "run_next"
        )
    )


def _compute_period_boundaries(
    partial_runs: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the run number offset and the next period's first position, per key and period."""
    periods = partial_runs.groupBy(*key, "_period").agg(
        count("*").alias("_n_pieces"),
        F.min("run_first").alias("_first"),
        min_by("_state", "_piece").alias("_opening"),
        max_by("_state", "_piece").alias("_closing"),
    )
    window = Window.partitionBy(*key).orderBy("_period")
    continues_run = col("_opening").eqNullSafe(lag("_closing").over(window))
    return periods.withColumn(
        "_n_started", col("_n_pieces") - continues_run.cast("int")
    ).select(
        *key,
        "_period",
        (F.sum("_n_started").over(window) - col("_n_pieces")).alias("_shift"),
        lead("_first").over(window).alias("_next_period"),
    )
