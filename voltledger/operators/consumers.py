"""Monthly consumer counts per set, forward-filled from irregularly reported counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lead, least, sequence

from voltledger.functions.dates import to_month_number
from voltledger.functions.text import clean_text
from voltledger.operators.lookup import join_lookup
from voltledger.operators.ordering import deduplicate_keep_last
from voltledger.operators.series import with_month_number

_JOIN_KEY = ["set_id", "month_no"]


def with_consumer_counts(
    facts: DataFrame, counts: DataFrame, valid_months: int = 12
) -> DataFrame:
    """Add ``n_consumers``, the set's latest count as of each month, or null if there is none.

    A count is valid until the next one, for at most ``valid_months``, regardless of who owns the
    set. Set ids in ``counts`` are trimmed, counts below 1 are ignored, and duplicates for a set and
    month resolve to the latest count.
    """
    valid_counts = with_month_number(
        counts.filter(col("n_consumers") > 0).dropna(subset="set_id")
    )
    latest_counts = deduplicate_keep_last(
        valid_counts.withColumn("set_id", clean_text(col("set_id"))),
        _JOIN_KEY,
        ["count_id"],
    )
    month = col("month_no")
    next_count_month = lead(month).over(Window.partitionBy("set_id").orderBy(month))
    covered_months = explode(sequence(month, col("expiry") - 1))
    monthly_counts = latest_counts.withColumn(
        "expiry", least(next_count_month, month + valid_months)
    ).select("set_id", covered_months.alias("month_no"), "n_consumers")
    joined = join_lookup(
        facts.withColumn("month_no", to_month_number()),
        monthly_counts,
        _JOIN_KEY,
        "left",
    )
    return joined.select(*facts.columns, "n_consumers")
