"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007).

Documents share an edge if their fingerprints are within a small Hamming distance, and each
connected component is a group. Identical fingerprints are aggregated before the shuffle, so a large
group of duplicates costs no more than one document. :mod:`voltledger.llm.gray_index` finds the
edges between distinct fingerprints.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    min_by,
    nvl,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from voltledger.llm.corpus import (
    KEY_TYPE,
    document_key,
    sanitized_text,
    wrap_with_keys,
    exclude_by_keys,
)
from voltledger.llm.gray_index import find_hamming_edges
from voltledger.llm.ragged import iter_chunk_slices
from voltledger.llm.spans import let
from voltledger.operators.components import find_connected_components
from voltledger.operators.lookup import Lookup, join_lookup
from voltledger.scratch import working_tables, write_out

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASHES_PER_STEP = 2**18
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, the bitwise majority of its shingles' XXH64.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return concat_ws(
                " ", *[get(words, start + i) for i in range(shingle_words)]
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(starts, lambda start: xxhash64(build_shingle(start)))
        return when(size(words) > 0, hashes).otherwise(array())

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    normalized = translate(
        sanitized_text(),
        _ASCII_UPPERCASE + "\t\n\v\f\r",
        _ASCII_UPPERCASE.lower() + " " * 5,
    )
    hashes = let(array_remove(split(normalized, " "), ""), hash_shingles).alias(
        "hashes"
    )
    return docs.select(document_key(), hashes).mapInArrow(
        fingerprint_batches, f"key {KEY_TYPE}, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_size: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row.

    Edges connect fingerprints within Hamming distance ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Null, empty and
    blank texts have fingerprint 0 and are grouped like any other text. Duplicate rows are each
    counted and returned. Texts are not truncated, and extra columns are ignored. ``segment_size``
    limits the number of fingerprints per task and does not affect the result.
    """
    return _assign_groups(docs, shingle_words, max_distance, segment_size).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_size: int = 2**18,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the text hash
    and then the full-row hash, so exact duplicates are also reduced to one row.
    """
    members = _assign_groups(docs, shingle_words, max_distance, segment_size).filter(
        "component_size > 1"
    )
    is_canonical = col("key") == col("first")
    key_counts = members.groupBy("key", is_canonical.alias("stays")).agg(
        count("*").alias("n")
    )
    affected_keys = write_out(key_counts.filter(~col("stays") | (col("n") > 1)))
    unaffected_docs = exclude_by_keys(docs, affected_keys)
    tied_keys = Lookup(affected_keys.filter("stays").select("key"))
    if tied_keys.is_empty:
        return unaffected_docs
    tied_rows = tied_keys.join_to(
        wrap_with_keys(docs), ["key"], "left_semi", even_keys=True
    )
    deduplicated = tied_rows.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, segment_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, canonical key (``first``) and group size."""
    fingerprints = write_out(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("key.doc_id").isNull().alias("unnumbered"), "key")
    with working_tables(docs.sparkSession) as materialize:
        nodes = materialize(
            fingerprints.groupBy(col("fingerprint").alias("code")).agg(
                F.min(sort_key).alias("best"), count("*").alias("n")
            )
        )
        edges = find_hamming_edges(
            nodes.select("code"), max_distance, segment_size, materialize
        )
        components = find_connected_components(edges, "one", "other").withColumnRenamed(
            "node", "code"
        )
        nodes_with_root = nodes.join(components, "code", "left").withColumn(
            "root", nvl("root", "code")
        )
        nodes_with_root = materialize(
            nodes_with_root.withColumnRenamed("code", "fingerprint")
        )
        groups = nodes_with_root.groupBy("root").agg(
            F.min("best")["key"].alias("first"), F.sum("n").alias("component_size")
        )
        members = join_lookup(
            nodes_with_root, groups.filter("component_size > 1"), ["root"]
        )
        group_lookup = Lookup(members.select("fingerprint", "first", "component_size"))
    return group_lookup.join_to(fingerprints, ["fingerprint"], "left").withColumns(
        {"first": nvl("first", "key"), "component_size": nvl("component_size", lit(1))}
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each row's hashes, using one histogram per byte position."""
    sizes = np.diff(hashes.offsets.to_numpy())
    result = np.zeros((len(sizes), 8), np.uint8)
    for row_slice in iter_chunk_slices(sizes + 256, _HASHES_PER_STEP):
        hash_bytes = (
            hashes[row_slice].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        )
        n_rows = row_slice.stop - row_slice.start
        bin_offsets = np.repeat(np.arange(n_rows) * 256, sizes[row_slice])
        for byte in range(8):
            histograms = np.bincount(
                bin_offsets + hash_bytes[:, byte], minlength=n_rows * 256
            )
            bit_counts = histograms.reshape(n_rows, 256) @ _BYTE_TO_BITS
            result[row_slice, byte] = np.packbits(
                2 * bit_counts > sizes[row_slice, None], bitorder="little"
            )
    return pa.array(result.view(np.int64).ravel())
