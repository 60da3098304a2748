"""Tests for top-k vector search, checked against brute-force scoring."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.support import table, add_conflicting_columns
from tests.support import assert_same_table, collect_sorted_rows
from voltledger.llm import queries, search
from voltledger.llm.queries_sql import NEAREST_VECTORS
from voltledger.llm.search import Shard, build_block_index, quantize, top_k


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, "vec_id long, weights array<long>")
    )


def reference_top_k(
    weights: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    result = []
    for query_id in query_ids:
        candidates = {i: vector for i, vector in weights.items() if i != query_id}
        scores = [
            (-math.sumprod(weights[query_id], vector), i)
            for i, vector in candidates.items()
        ]
        result += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return result


@pytest.mark.parametrize(("block_size", "shard_weights"), [(8, 2**22), (3, 300)])
def test_results_are_exact_with_negative_weights_and_many_ties(
    spark, block_size, shard_weights
):
    matrix = np.random.default_rng(5).integers(-3, 4, (400, 4))
    matrix[::3], matrix[10] = matrix[0], 0
    weights = dict(zip(range(-100, 300), matrix.tolist()))
    vectors_df = make_vectors_df(spark, weights.items())
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, block_size, shard_weights
    )
    assert collect_sorted_rows(result_df) == reference_top_k(
        weights, list(weights)[::2], 5
    )


def test_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(6)
    matrix = np.repeat(rng.integers(-99, 99, (40, 16)), 24, axis=0)
    matrix += rng.integers(-5, 5, matrix.shape)
    weights = dict(enumerate(matrix.tolist()))
    shard = Shard(
        build_block_index(make_vectors_df(spark, weights.items()), 16, 8).toArrow()
    )
    ids, _ = shard.best(100, matrix[100], 5)
    assert ids.tolist() == [row[2] for row in reference_top_k(weights, [100], 5)]
    assert shard.n_blocks_scored < len(shard.maxima) / 10


def test_prunes_shards_that_cannot_improve_local_top_k(spark, monkeypatch):
    noise = np.random.default_rng(7).integers(-5, 5, (640, 16))
    weights = dict(
        enumerate((np.repeat(99 * np.eye(16, dtype=int), 40, axis=0) + noise).tolist())
    )
    visit_counts = []
    original_search_shards = search._search_shards

    def search_shards_spy(blocks, visits, n, k):
        visit_counts.append(n)
        return original_search_shards(blocks, visits, n, k)

    monkeypatch.setattr(search, "_search_shards", search_shards_spy)
    monkeypatch.setattr(search, "_PAGE_SHARDS", 5)
    monkeypatch.setattr(search, "_MAX_BATCH", 7)
    vectors_df = make_vectors_df(spark, weights.items())
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id % 4 = 0"), 5, shard_weights=640
    )
    assert collect_sorted_rows(result_df) == reference_top_k(
        weights, list(weights)[::4], 5
    )
    assert visit_counts[0] == 160 and visit_counts[1] <= 2 * 160


def test_unindexed_query_searches_all_shards(spark):
    vectors_df = make_vectors_df(spark, [(i, [i, 1]) for i in range(12)])
    result_df = top_k(
        vectors_df, make_vectors_df(spark, [(99, [1, -20])]), 5, shard_weights=6
    )
    assert collect_sorted_rows(result_df) == [
        (99, rank, 12 - rank, -8 - rank) for rank in range(1, 6)
    ]


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [
        (1, [1.0, 0.5]),
        (1, [1.0, 0.5]),
        (2, [-0.001]),
        (3, []),
        (4, [0.5, 1.0, 7.0]),
    ]
    embeddings_df = table(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    quantized_df = quantize(add_conflicting_columns(embeddings_df), scale=4)
    result_df = top_k(quantized_df, quantized_df.filter("vec_id = 1 OR vec_id > 4"), 5)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 4, 16),
        (1, 2, 3, 0),
        (1, 3, 2, -4),
    ]


def test_returns_empty_without_candidates_or_queries(spark):
    single_df = make_vectors_df(spark, [(1, [2])])
    empty_df = make_vectors_df(spark, [])
    for inputs in [
        (single_df, single_df),
        (empty_df, single_df),
        (single_df, empty_df),
    ]:
        assert top_k(*inputs, 3).isEmpty()


def test_large_scores_are_exact_or_raise_on_overflow(spark):
    large_df = make_vectors_df(spark, [(1, [2**31 + 1]), (2, [2**31 + 3])])
    assert top_k(large_df, large_df, 1).first().score == (2**31 + 1) * (2**31 + 3)
    overflow_df = make_vectors_df(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(overflow_df, overflow_df, 1).collect()


def test_nearest_vectors_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(NEAREST_VECTORS).to_arrow_table()
    assert_same_table(queries.nearest_vectors(spark, sample_dir).toArrow(), expected)
