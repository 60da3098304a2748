"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Each dimension is treated as a term. Vectors with consecutive ids form a block, which stores each
term's maximum and minimum weight and a forward index of the vectors. A query's upper bound for a
block is the sum of its weights times those extrema. Blocks are scored in descending order of upper
bound until a bound falls below the k-th best score. See Mallia et al., "Faster Learned Sparse
Retrieval with Block-Max Pruning" (2024).

Consecutive blocks are grouped into shards and queries into batches, both of bounded size. Each task
searches one shard for one batch. A query first searches its home shard, which contains its own id.
The k-th score from that shard becomes the pruning threshold: other shards are searched only if
their upper bound is at least that score.

Pruning is effective when vectors are sparse or adjacent ids have similar vectors. For dense vectors
in random order, nearly every block is scored; the result is exact either way.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from voltledger.operators.lookup import Lookup
from voltledger.operators.ordering import top_k_per_group
from voltledger.scratch import materialize_and_measure, working_tables, write_out

_HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})
_VISITS = pa.schema({"vec_id": pa.int64(), "shard": pa.int64()})
_NO_SCORE = -(2**63)
_MIN_BATCH, _MAX_BATCH = 64, 4096
# Approximate number of shards whose bounds one task checks against a query batch.
_PAGE_SHARDS = 1024
_MAX_BLOCKS_PER_STEP = 256


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``weights``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    weights = transform(values, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", weights.alias("weights"))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int = 8,
    shard_weights: int = 2**22,
) -> DataFrame:
    """Return up to ``k`` top hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and integer ``weights``. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id, vector or weight are dropped, and ids are deduplicated
    by keeping the smallest vector. Short vectors are zero-padded. Extra columns are ignored. The job
    fails if a score could overflow 64 bits, rather than returning an incorrect result.
    ``shard_weights`` bounds task memory; neither it nor ``block_size`` affects the result.
    """
    with working_tables(vectors.sparkSession) as materialize:
        vectors, vector_stats = materialize_and_measure(
            _deduplicate_vectors(vectors),
            materialize,
            n=count("*"),
            terms=F.max(size("weights")),
        )
        n_terms = vector_stats["terms"] or 1
        n_shards = max(1, math.ceil(vector_stats["n"] * n_terms / shard_weights))
        blocks, shard_stats = materialize_and_measure(
            build_block_index(vectors, n_terms, block_size, n_shards),
            materialize,
            last=F.max("shard"),
        )
        queries, query_stats = materialize_and_measure(
            _assign_home_shard(queries, blocks, n_terms), materialize, n=count("*")
        )
        hits = _search_shards(
            blocks, queries.withColumn("kth", lit(_NO_SCORE)), query_stats["n"], k
        )
        if shard_stats["last"] and query_stats["n"]:
            hits = materialize(hits)
            queries = materialize(_with_kth_score(queries, hits, k))
            probes, probe_stats = materialize_and_measure(
                _find_candidate_shards(
                    blocks, shard_stats["last"] + 1, queries, query_stats["n"]
                ),
                materialize,
                n=count("*"),
            )
            probes = probes.join(queries.drop("shard"), "vec_id")
            hits = hits.union(_search_shards(blocks, probes, probe_stats["n"], k))
        top_hits = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return write_out(
            top_hits.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")
        )


def build_block_index(
    vectors: DataFrame, n_terms: int, block_size: int, n_shards: int = 1
) -> DataFrame:
    """Build block rows: ``shard``, ``vec_ids``, weights in ``forward``, ``maxima``, ``minima``."""
    tasks_per_shard = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    partitioned = vectors.repartitionByRange(n_shards * tasks_per_shard, "vec_id")
    numbered = partitioned.sortWithinPartitions("vec_id").withColumns(
        {
            "shard": floor(spark_partition_id() / tasks_per_shard),
            "serial": monotonically_increasing_id(),
        }
    )
    blocks = numbered.groupBy("shard", col("serial") - col("serial") % block_size).agg(
        sort_array(collect_list(struct("vec_id", _pad_weights(n_terms)))).alias("rows")
    )

    def reduce_weights(combine) -> Column:
        return aggregate(
            "rows",
            col("rows")[0]["weights"],
            lambda acc, row: zip_with(acc, row["weights"], lambda a, b: combine(a, b)),
        )

    return blocks.select(
        "shard",
        col("rows.vec_id").alias("vec_ids"),
        flatten("rows.weights").alias("forward"),
        reduce_weights(greatest).alias("maxima"),
        reduce_weights(least).alias("minima"),
    )


class WeightBounds:
    """Per-term maximum and minimum weights for each block or shard in a table."""

    def __init__(self, rows: pa.Table):
        self.maxima, self.minima = (
            _to_matrix(rows[name]) for name in ("maxima", "minima")
        )
        self._magnitudes = np.maximum(
            self.maxima.max(axis=0), -1.0 * self.minima.min(axis=0)
        )

    def bounds(self, query_id: int, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on the query's score for each block or shard."""
        if self._magnitudes @ np.abs(query.astype(float)) >= 2.0**63:
            raise OverflowError(f"the scores of query {query_id} may not fit 64 bits")
        return self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(query, 0)


class Shard(WeightBounds):
    """A searchable in-memory shard of blocks from :func:`build_block_index`."""

    def __init__(self, blocks: pa.Table):
        super().__init__(blocks)
        sizes = pc.list_value_length(blocks["vec_ids"]).to_numpy()
        self.filled = np.arange(sizes.max()) < sizes[:, None]
        self.vec_ids = np.zeros(self.filled.shape, np.int64)
        self.vec_ids[self.filled] = pc.list_flatten(blocks["vec_ids"]).to_numpy()
        self.forward = np.zeros((*self.filled.shape, self.maxima.shape[1]), np.int64)
        self.forward[self.filled] = _to_matrix(blocks["forward"], sizes.sum())
        self.n_blocks_scored = 0

    def best(
        self, query_id: int, query: np.ndarray, k: int, threshold: int = _NO_SCORE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors that score at least ``threshold``.

        The number of blocks scored per step grows to amortize NumPy overhead.
        """
        bounds = self.bounds(query_id, query)
        pending, step = np.argsort(-bounds), 1
        ids = scores = np.zeros(0, np.int64)
        while len(pending) and bounds[pending[0]] >= threshold:
            blocks, pending = pending[:step], pending[step:]
            blocks = blocks[bounds[blocks] >= threshold]
            new_ids = self.vec_ids[blocks]
            new_scores = self.forward[blocks] @ query
            is_candidate = (
                (new_scores >= threshold) & self.filled[blocks] & (new_ids != query_id)
            )
            ids = np.append(ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            threshold = scores[-1] if len(scores) == k else threshold
            step = min(2 * step, _MAX_BLOCKS_PER_STEP)
            self.n_blocks_scored += len(blocks)
        return ids, scores


def _assign_home_shard(
    queries: DataFrame, blocks: DataFrame, n_terms: int
) -> DataFrame:
    """Assign each query to the ``shard`` containing its id, defaulting to shard 0."""
    home_shards = blocks.select(explode("vec_ids").alias("vec_id"), "shard")
    padded_queries = _deduplicate_vectors(queries).select(
        "vec_id", _pad_weights(n_terms)
    )
    return padded_queries.join(home_shards, "vec_id", "left").fillna(0, "shard")


def _with_kth_score(queries: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add ``kth``, the minimum score a vector needs to enter the query's top ``k``."""
    kth_scores = hits.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score")).alias("kth")
    )
    joined = queries.join(kth_scores, "vec_id", "left")
    return joined.withColumn("kth", nvl("kth", lit(_NO_SCORE)))


def _find_candidate_shards(
    blocks: DataFrame, n_shards: int, queries: DataFrame, n_queries: int
) -> DataFrame:
    """Pair each query's ``vec_id`` with every non-home ``shard`` whose bound is >= its ``kth``."""

    def summarize_shard(rows: pa.Table) -> pa.Table:
        maxima = _to_matrix(rows["maxima"]).max(axis=0)
        minima = _to_matrix(rows["minima"]).min(axis=0)
        return pa.table(
            {"shard": rows["shard"][:1], "maxima": [maxima], "minima": [minima]}
        )

    def prune_shards(page: pa.Table, batch: pa.Table) -> pa.Table:
        if not (page.num_rows and batch.num_rows):
            return _VISITS.empty_table()
        weight_bounds = WeightBounds(page)
        shards = page["shard"].to_numpy()
        candidates = [
            shards[
                (weight_bounds.bounds(query_id, query) >= threshold)
                & (shards != home_shard)
            ]
            for (query_id, query, threshold), home_shard in zip(
                _iter_queries(batch), batch["shard"].to_numpy()
            )
        ]
        query_ids = np.repeat(
            batch["vec_id"].to_numpy(), [len(shard_ids) for shard_ids in candidates]
        )
        return pa.table([query_ids, np.concatenate(candidates)], schema=_VISITS)

    n_pages = math.ceil(n_shards / _PAGE_SHARDS)
    n_batches = math.ceil(n_queries / _MAX_BATCH)
    block_bounds = blocks.select("shard", "maxima", "minima")
    pages = block_bounds.groupBy("shard").applyInArrow(
        summarize_shard, block_bounds.schema
    )
    pages = pages.withColumns(
        {"page": _hash_bucket(n_pages, "shard"), "batch": _explode_buckets(n_batches)}
    )
    query_batches = queries.withColumns(
        {"page": _explode_buckets(n_pages), "batch": _hash_bucket(n_batches, "vec_id")}
    )
    cogrouped = pages.groupBy("page", "batch").cogroup(
        query_batches.groupBy("page", "batch")
    )
    return cogrouped.applyInArrow(prune_shards, "vec_id long, shard long")


def _search_shards(
    blocks: DataFrame, probes: DataFrame, n_probes: int, k: int
) -> DataFrame:
    """Return the top hits per (query, shard) probe, replicating each shard per query batch."""

    def search_shard(rows: pa.Table, batch: pa.Table) -> pa.Table:
        if not (rows.num_rows and batch.num_rows and k > 0):
            return _HITS.empty_table()
        shard = Shard(rows)
        hits = [
            shard.best(query_id, query, k, threshold)
            for query_id, query, threshold in _iter_queries(batch)
        ]
        query_ids = np.repeat(batch["vec_id"].to_numpy(), [len(ids) for ids, _ in hits])
        return pa.table([query_ids, *np.hstack(hits)], schema=_HITS)

    probes_per_core = n_probes // blocks.sparkSession.sparkContext.defaultParallelism
    n_batches = ceil(count("*") / min(max(probes_per_core, _MIN_BATCH), _MAX_BATCH))
    batch_counts = Lookup(probes.groupBy("shard").agg(n_batches.alias("n_batches")))
    replicated_blocks = batch_counts.join_to(blocks, ["shard"], even_keys=True)
    replicated_blocks = replicated_blocks.withColumn(
        "batch", _explode_buckets(col("n_batches"))
    )
    query_batches = batch_counts.join_to(probes, ["shard"])
    query_batches = query_batches.withColumn(
        "batch", _hash_bucket(col("n_batches"), "vec_id")
    )
    cogrouped = replicated_blocks.groupBy("shard", "batch").cogroup(
        query_batches.groupBy("shard", "batch")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )


def _iter_queries(batch: pa.Table) -> Iterator[tuple[int, np.ndarray, int]]:
    return zip(
        batch["vec_id"].to_numpy(),
        _to_matrix(batch["weights"]),
        batch["kth"].to_numpy(),
    )


def _hash_bucket(n: Column | int, key: str) -> Column:
    return pmod(xxhash64(key), lit(n))


def _explode_buckets(n: Column | int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n) - 1))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    weights = col("weights").cast("array<long>")
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall(weights, lambda x: x.isNotNull())
    )
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return valid_vectors.groupBy(vec_id).agg(F.min(weights).alias("weights"))


def _pad_weights(n_terms: int) -> Column:
    zeros = array_repeat(lit(0).cast("long"), n_terms)
    return F.slice(concat("weights", zeros), 1, n_terms).alias("weights")


def _to_matrix(lists: pa.ChunkedArray, n_rows: int | None = None) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(n_rows or len(lists), -1)
