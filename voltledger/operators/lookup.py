"""Skew-aware joins between a large table and a smaller lookup table.

One distributor, delivery or remote resource can account for a third of all rows, and the tables
keyed by them grow with the data. The lookup side is therefore measured first: it is broadcast if
it fits, and otherwise joined with a shuffle that salts the hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    NumericType,
    StringType,
    StructField,
)

from voltledger.limits import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from voltledger.scratch import materialize_and_measure, write_out

# A key outside the 10,000 most frequent has under 0.01% of the rows and is not salted.
_MAX_SALTED_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 32
_WORD_BYTES = 8


class Lookup:
    """A lookup table that is materialized and measured once for reuse across joins."""

    def __init__(self, entries: DataFrame):
        row_bytes = sum(
            map(_estimate_field_bytes, entries.schema),
            lit(_ROW_OVERHEAD_BYTES).cast("long"),
        )
        self.entries, stats = materialize_and_measure(entries, n_bytes=F.sum(row_bytes))
        self.n_bytes = stats["n_bytes"] or 0
        self.is_empty = self.n_bytes == 0
        self.fits_broadcast = self.n_bytes <= MAX_BROADCAST_BYTES.of(
            entries.sparkSession
        )

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        even_keys: bool = False,
    ) -> DataFrame:
        """Return ``rows.join(entries, on, how)`` for an inner, left, left semi or left anti join.

        Set ``even_keys`` when the join keys cannot be skewed, to skip the per-key row count.
        """
        if self.fits_broadcast:
            return rows.join(broadcast(self.entries), list(on), how)
        if even_keys:
            return rows.join(self.entries.hint("merge"), list(on), how)
        return _salted_join(rows, self.entries, list(on), how)

    def join_in_tasks(
        self, rows: DataFrame, on: Sequence[str], how: str, n_partitions: int | None
    ) -> DataFrame:
        """Like :meth:`join_to` for unskewed keys, using ``n_partitions`` for a sort-merge join."""
        if self.fits_broadcast or not n_partitions:
            return self.join_to(rows, on, how, even_keys=True)
        entries = self.entries.repartition(n_partitions, *on).hint("merge")
        return rows.repartition(n_partitions, *on).join(entries, list(on), how)


def join_lookup(
    rows: DataFrame,
    entries: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    even_keys: bool = False,
    counts: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`Lookup`.

    ``counts`` names a column of ``entries`` holding each key's frequency in ``rows``. When it is
    set, an inner join that is too large to broadcast shuffles only the rows with rare keys.
    """
    lookup = Lookup(entries)
    if counts and how == "inner" and not (lookup.fits_broadcast or lookup.is_empty):
        return _partial_broadcast_join(rows, lookup, list(on), col(counts))
    return lookup.join_to(rows, on, how, even_keys=even_keys)


def _estimate_field_bytes(field: StructField) -> Column:
    value, dtype = col(field.name), field.dataType
    if isinstance(dtype, AtomicType) and not isinstance(dtype, StringType):
        return lit(_WORD_BYTES)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_bytes = array_size(value) * _WORD_BYTES
    else:
        payload_bytes = octet_length(value.cast("string"))
    return coalesce(payload_bytes, lit(0)) + _WORD_BYTES


def _partial_broadcast_join(
    rows: DataFrame, lookup: Lookup, on: list[str], n_rows: Column
) -> DataFrame:
    """Broadcast as many of the most frequent keys as fit, and shuffle-join the remaining rows."""
    spark = rows.sparkSession
    # Frequent keys are broadcast twice (inner and anti join), so each copy gets half the limit.
    broadcast_fraction = max(MAX_BROADCAST_BYTES.of(spark), 0) / 2 / lookup.n_bytes
    (cutoff,) = lookup.entries.agg(
        percentile_approx(n_rows, 1 - broadcast_fraction)
    ).first()
    frequent = Lookup(lookup.entries.filter(n_rows > cutoff))
    if cutoff > ROWS_PER_SALT.of(spark) or not frequent.fits_broadcast:
        return lookup.join_to(rows, on)
    rare_entries = lookup.entries.filter(n_rows <= cutoff).hint("merge")
    remaining_rows = frequent.join_to(rows, on, "left_anti")
    return frequent.join_to(rows, on).unionByName(remaining_rows.join(rare_entries, on))


def _salted_join(
    rows: DataFrame, entries: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted in proportion to their size, replicating their entries per salt."""
    hot_keys, stats = materialize_and_measure(
        rows.groupBy(xxhash64(*on).alias("_key"))
        .agg(ceil(count("*") / ROWS_PER_SALT.of(rows.sparkSession)).alias("_n_salts"))
        .filter(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"))
        .limit(_MAX_SALTED_KEYS),
        n_keys=count("*"),
    )
    if not stats["n_keys"]:
        return rows.join(entries.hint("merge"), on, how)
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        keyed = df.withColumn("_key", xxhash64(*on)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return keyed.select(*df.columns, salt.alias("_salt"))

    # Salting by row position distributes even identical rows. Persist the salts before the
    # shuffle, because a retried task may read its rows in a different order.
    salted_rows = write_out(
        add_salt(rows, pmod(xxhash64(monotonically_increasing_id()), n_salts))
    )
    replicated_entries = add_salt(entries, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_entries.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
