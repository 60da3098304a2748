"""Detect pairs of sets that report identical values over consecutive months.

Many sets share individual values, or one constant value for years, so a self-join on values would
do quadratic work for irrelevant matches. Every qualifying run contains a minimum-length window in
which the values vary, and any two sets that share such a window have a qualifying run. Only those
sets become candidate pairs, so the cost scales with the output size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_xor,
    col,
    collect_list,
    count,
    greatest,
    size,
    struct,
    xxhash64,
)

from voltledger.functions.dates import month_number_to_date
from voltledger.operators.lookup import join_lookup
from voltledger.operators.series import with_month_number
from voltledger.schema import INDICATOR_COLUMNS, SET_KEY
from voltledger.scratch import materialize

_OTHER_KEY_ALIASES = {name: f"other_{name}" for name in SET_KEY}
_PAIR_KEY = (*SET_KEY, *_OTHER_KEY_ALIASES.values())


def copied_figures(facts: DataFrame, min_months: int = 6) -> DataFrame:
    """Find runs of at least ``min_months`` in which two sets have identical, non-constant values.

    Months with no positive value never match. Each pair lists the set with the lower key first.
    """
    reported = with_month_number(facts).filter(greatest(*INDICATOR_COLUMNS) > 0)
    monthly_values = reported.select(
        *SET_KEY, "month_no", struct(*INDICATOR_COLUMNS).alias("figures")
    )
    left = join_lookup(
        monthly_values,
        _find_candidate_pairs(monthly_values, min_months),
        SET_KEY,
        even_keys=True,
    )
    right = monthly_values.withColumnsRenamed(_OTHER_KEY_ALIASES)
    matched = left.join(right, [*_OTHER_KEY_ALIASES.values(), "month_no", "figures"])
    row_number = F.row_number().over(Window.partitionBy(*_PAIR_KEY).orderBy("month_no"))
    return (
        matched.withColumn("run", col("month_no") - row_number)
        .groupBy(*_PAIR_KEY, "run")
        .agg(
            month_number_to_date(F.min("month_no")).alias("first_month"),
            month_number_to_date(F.max("month_no")).alias("last_month"),
            count("*").cast("int").alias("n_months"),
            (F.min("figures") < F.max("figures")).alias("varies"),
        )
        .filter(col("varies") & (col("n_months") >= min_months))
        .drop("run", "varies")
    )


def _find_candidate_pairs(monthly_values: DataFrame, window_size: int) -> DataFrame:
    """Pair sets that share a non-constant window's hash, expanding identical buckets only once."""
    window = (
        Window.partitionBy(*SET_KEY)
        .orderBy("month_no")
        .rangeBetween(0, window_size - 1)
    )
    window_hashes = materialize(
        monthly_values.withColumn("stretch", collect_list("figures").over(window))
        .filter(
            (size("stretch") == window_size)
            & (array_min("stretch") < array_max("stretch"))
        )
        .select(*SET_KEY, xxhash64("month_no", "stretch").alias("stretch"))
    )
    distinct_buckets = (
        window_hashes.groupBy("stretch")
        .agg(count("*").alias("n_sets"), bit_xor(xxhash64(*SET_KEY)).alias("members"))
        .filter(col("n_sets") > 1)
        .groupBy("n_sets", "members")
        .agg(F.min("stretch").alias("stretch"))
    )
    members = materialize(
        join_lookup(window_hashes, distinct_buckets, ["stretch"], "left_semi")
    )
    pairs = join_lookup(
        members, members.withColumnsRenamed(_OTHER_KEY_ALIASES), ["stretch"]
    )
    return (
        pairs.filter(array(*SET_KEY) < array(*_OTHER_KEY_ALIASES.values()))
        .select(*_PAIR_KEY)
        .distinct()
    )
