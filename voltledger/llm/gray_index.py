"""An exact Hamming-distance self-join of 64-bit codes using a Gray-order hierarchical index.

Codes that are adjacent in Gray order share most of their leading bits, so the codes are sorted by
Gray rank and grouped into a tree. Each node stores, as a mask and a pattern, the bits common to all
codes in its subtree that no ancestor already covers. A probe accumulates Hamming distance as it
descends and prunes a subtree once the limit is exceeded. See Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

The sorted codes are split into segments of bounded size. The index levels above the segments are
broadcast and route each probe to its few candidate segments; the levels within a segment are built
by the task that searches it.

A single tree prunes poorly near the root, where a probe has accumulated little distance. However,
two codes within distance ``d`` agree on at least one of ``d + 1`` blocks of bits. One tree is
therefore built per block, with that block rotated to the front and required to match exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from voltledger.operators.components import contract_to_stars
from voltledger.operators.lookup import Lookup
from voltledger.scratch import Materializer

BITS = 64
_FANOUT = 8
# Number of (probe, node) pairs expanded per search step.
_FRONTIER_SIZE = 2**15
# Caps the broadcast, which takes 28 bytes per segment. The segment size grows to respect the cap.
_MAX_SEGMENTS = 2**20


class GrayTree:
    """An index over Gray-ordered groups of codes, built from each group's bitwise AND and OR."""

    def __init__(self, and_bits: np.ndarray, or_bits: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), _FANOUT)
            parent_and = np.bitwise_and.reduceat(and_bits, group_starts)
            parent_or = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_varying_bits = np.repeat(parent_and ^ parent_or, _FANOUT)[
                : len(and_bits)
            ]
            self.levels.insert(
                0, (~(and_bits ^ or_bits) & parent_varying_bits, and_bits)
            )
            and_bits, or_bits = parent_and, parent_or
        self.levels.insert(0, (~(and_bits ^ or_bits), and_bits))

    def search(
        self, probes: np.ndarray, max_distance: int, prefix_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (probe, group) indices. The leading ``prefix_bits`` must not differ."""
        prefix_mask = np.uint64(2**BITS - 2 ** (BITS - prefix_bits))
        zeros = np.zeros(len(probes), np.int64)
        stack = [(0, np.arange(len(probes)), zeros, zeros)]
        while stack:
            depth, probe_idx, node_idx, distances = stack.pop()
            masks, patterns = self.levels[depth]
            if depth:
                node_idx = (node_idx[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                parent_idx = np.flatnonzero(node_idx < len(masks)) // _FANOUT
                probe_idx = probe_idx[parent_idx]
                node_idx = node_idx[node_idx < len(masks)]
                distances = distances[parent_idx]
            diff_bits = (probes[probe_idx] ^ patterns[node_idx]) & masks[node_idx]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distances <= max_distance) & (diff_bits & prefix_mask == 0)
            )
            for start in range(0, len(candidates), _FRONTIER_SIZE):
                chunk = candidates[start : start + _FRONTIER_SIZE]
                if depth + 1 == len(self.levels):
                    yield probe_idx[chunk], node_idx[chunk]
                else:
                    stack.append(
                        (depth + 1, probe_idx[chunk], node_idx[chunk], distances[chunk])
                    )


def find_hamming_edges(
    codes: DataFrame, max_distance: int, segment_size: int, materialize: Materializer
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect codes within ``max_distance`` of each other.

    The edges form the same connected components as the full set of matching pairs. ``codes`` must
    have distinct values in its ``code`` column. A task emits at most one edge per code, however
    many pairs it finds, and processes at most about twice ``segment_size`` codes.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    block_bits = BITS // (max_distance + 1)
    segment_size = max(
        segment_size, codes.count() * (max_distance + 1) // _MAX_SEGMENTS
    )

    def find_segment_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        probes = _to_uint64(table["code"])
        member_codes = probes[: len(probes) - table["rank"].null_count]
        edge_chunks = [(probes[:0], probes[:0])]
        n_new_edges = 0
        for probe_idx, member_idx in GrayTree(member_codes, member_codes).search(
            probes, max_distance, block_bits
        ):
            is_later = probe_idx > member_idx
            edge_chunks.append(
                (probes[probe_idx[is_later]], member_codes[member_idx[is_later]])
            )
            n_new_edges += is_later.sum()
            if n_new_edges > len(probes) + _FRONTIER_SIZE:
                edge_chunks = [contract_to_stars(*np.hstack(edge_chunks))]
                n_new_edges = 0
        src, dst = contract_to_stars(*np.hstack(edge_chunks))
        rotation = pa.repeat(table["turn"][0], len(src))
        return pa.table(
            {"turn": rotation, "one": src.view(np.int64), "other": dst.view(np.int64)}
        )

    members = materialize(
        _assign_segments(
            codes, [block_bits * i for i in range(max_distance + 1)], segment_size
        )
    )
    segment_probes = materialize(
        _build_segment_probes(members, max_distance, block_bits)
    )
    edges = (
        _salt_skewed_segments(members, segment_probes, segment_size)
        .groupBy("turn", "segment", "salt")
        .applyInArrow(find_segment_edges, "turn int, one long, other long")
    )
    inverse_rotation = BITS - col("turn")
    return edges.select(
        *[
            _rotate_left(col(endpoint), inverse_rotation).alias(endpoint)
            for endpoint in ("one", "other")
        ]
    )


def _assign_segments(
    codes: DataFrame, rotations: list[int], segment_size: int
) -> DataFrame:
    """Return one row per code and rotation, with its Gray ``rank`` and ``segment``."""
    exploded = codes.select("code", explode(lit(rotations)).alias("turn"))
    ranked = exploded.withColumn("code", _rotate_left(col("code"), col("turn")))
    rank = col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
        rank = col("rank")
    # Flip the sign bit so that Spark's signed sort order matches the unsigned rank order.
    ranked = ranked.withColumn("rank", rank.bitwiseXOR(-(2 ** (BITS - 1))))
    ordered = ranked.repartitionByRange("turn", "rank").sortWithinPartitions(
        "turn", "rank"
    )
    row_id = col("segment")
    return ordered.withColumn("segment", monotonically_increasing_id()).withColumn(
        "segment", row_id - row_id % segment_size
    )


def _build_segment_probes(
    members: DataFrame, max_distance: int, block_bits: int
) -> DataFrame:
    """Return one probe row per code for each later segment that could contain a match."""
    summaries = (
        members.groupBy("turn", "segment")
        .agg(bit_and("code").alias("all_set"), bit_or("code").alias("any_set"))
        .toArrow()
        .sort_by("segment")
    )
    summaries_bc = members.sparkSession.sparkContext.broadcast(summaries)

    def build_segment_index(rotation: int) -> tuple[np.ndarray, GrayTree]:
        rotation_summaries = summaries_bc.value.filter(
            summaries_bc.value["turn"].to_numpy() == rotation
        )
        tree = GrayTree(
            _to_uint64(rotation_summaries["all_set"]),
            _to_uint64(rotation_summaries["any_set"]),
        )
        return rotation_summaries["segment"].to_numpy(), tree

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {
            rotation: build_segment_index(rotation)
            for rotation in summaries_bc.value["turn"].unique().to_pylist()
        }
        for batch in batches:
            for rotation, (segment_ids, tree) in trees.items():
                rows = batch.filter(batch["turn"].to_numpy() == rotation)
                for probe_idx, segment_idx in tree.search(
                    _to_uint64(rows["code"]), max_distance, block_bits
                ):
                    is_later = (
                        segment_ids[segment_idx] > rows["segment"].to_numpy()[probe_idx]
                    )
                    routed = rows.take(probe_idx[is_later]).drop_columns("segment")
                    yield routed.append_column(
                        "segment", pa.array(segment_ids[segment_idx[is_later]])
                    )

    probes = members.select("turn", "code", "segment")
    return probes.mapInArrow(route_probes, "turn int, code long, segment long")


def _salt_skewed_segments(
    members: DataFrame, probes: DataFrame, segment_size: int
) -> DataFrame:
    """Union members and probes, salting skewed segments' probes and replicating their members."""
    segment_keys = ["turn", "segment"]
    salt_counts = probes.groupBy(*segment_keys).agg(
        ceil(count("*") / segment_size).alias("n_salts")
    )
    skewed_segments = Lookup(salt_counts.filter(col("n_salts") > 1))
    n_salts = coalesce("n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            skewed_segments.join_to(df, segment_keys, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    replicated_members = add_salt(members, explode(sequence(lit(0), n_salts - 1)))
    salted_probes = add_salt(probes, pmod(xxhash64("code"), n_salts))
    return replicated_members.unionByName(salted_probes, allowMissingColumns=True)


def _rotate_left(code: Column, bits: Column) -> Column:
    shifted = call_function("shiftleft", code, bits)
    return shifted.bitwiseOR(call_function("shiftrightunsigned", code, BITS - bits))


def _to_uint64(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return codes.to_numpy().view(np.uint64)
