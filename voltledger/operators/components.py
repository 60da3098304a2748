"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and long paths contract in a polylogarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from voltledger.operators.lookup import join_lookup
from voltledger.scratch import write_out


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    current_edges = _normalize_edges(edges, col(src_col), col(dst_col))
    while True:
        current_edges = write_out(
            current_edges.mapInPandas(_contract_batches, current_edges.schema)
        )
        if _has_converged(current_edges):
            return current_edges.select(
                col("high").alias("node"), col("low").alias("root")
            )
        current_edges = _small_star(_large_star(current_edges))


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges.where(src != dst).select(*endpoints).distinct()


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return _normalize_edges(joined, col("high"), coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "high"), ["high"])
    src = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _normalize_edges(joined, src, col("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("points_down").alias("down")
    )
    return degrees.where((col("down") == 1) & (col("n") > 1)).isEmpty()


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract each Arrow batch's edges to stars, as a map-side combine that saves iterations."""
    for batch in batches:
        high, low = contract_to_stars(batch["high"].to_numpy(), batch["low"].to_numpy())
        yield pd.DataFrame({"high": high, "low": low})
