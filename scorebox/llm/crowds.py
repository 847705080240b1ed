"""Compare sets that share a very frequent prefix shingle without materializing a row per pair.

Each such *dense group* (the ``crowd`` column) is split into tiles of bounded size, and a task
computes all of a tile's overlaps by binary matrix multiplication. Pairs within the group's largest
known component are skipped, so a huge, already connected near-duplicate cluster has linear cost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.llm.arrays import flatten_list_column, iter_run_slices
from scorebox.llm.shingles import SimilarityConfig
from scorebox.operators.relational import null_safe_join

# Smaller sets are given this weight, which also bounds the number of sets per tile.
_MIN_WEIGHT = 1024
_COLUMNS_PER_BATCH = 2048


def find_dense_group_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    spanning_only: bool,
) -> DataFrame:
    """Return (a, b) links between components, given (crowd, node, component, size) rows.

    ``shingle_sets`` holds each node's ``shingles``. With ``spanning_only``, each tile returns only
    a spanning forest of the components it connects. Several tiles may emit the same link.
    """
    weight = F.greatest("size", F.lit(_MIN_WEIGHT))
    component_weights = members.groupBy("crowd", "component").agg(
        F.sum(weight).alias("weight")
    )
    tile_size = similarity.tile_shingles
    grids = component_weights.groupBy("crowd").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_size).alias("rows"),
        F.ceil(F.sum("weight") / tile_size).alias("columns"),
    )
    node_hash = F.xxhash64("crowd", "node")
    assigned = null_safe_join(members, grids.where("rows > 0"), ["crowd"]).withColumns(
        {
            "row": F.when(
                F.col("component") != F.col("largest"), F.pmod(node_hash, "rows")
            ),
            "column": F.pmod(node_hash, "columns"),
        }
    )
    column_tiles = F.transform(
        _index_range("rows"), lambda row: _tile_key(row, F.col("column"))
    )
    row_tiles = F.transform(
        _index_range("columns"), lambda column: _tile_key(F.col("row"), column)
    )
    tiles = F.when(F.col("row").isNull(), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    replicated = assigned.join(shingle_sets, "node").withColumn(
        "tile", F.explode(tiles)
    )
    is_query = F.col("row").eqNullSafe(F.col("tile.row")).alias("asks")
    return (
        replicated.select("crowd", "tile.*", is_query, "component", "size", "shingles")
        .groupBy("crowd", "row", "column")
        .applyInArrow(
            lambda tile: _find_tile_links(tile, similarity, spanning_only),
            "a long, b long",
        )
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _tile_key(row: Column, column: Column) -> Column:
    return F.struct(row.alias("row"), column.alias("column"))


def _find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig, spanning_only: bool
) -> pa.Table:
    is_query = tile["asks"].to_numpy()
    sizes = tile["size"].to_numpy()
    components = tile["component"].to_numpy()
    is_similar = similarity.reached(
        _count_overlaps(tile["shingles"], is_query), sizes[is_query, None] + sizes
    )
    query_idx, match_idx = np.nonzero(
        is_similar & (components[is_query, None] != components)
    )
    a = components[is_query][query_idx]
    b = components[match_idx]
    if spanning_only:
        a, b = _find_spanning_links(a, b)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _count_overlaps(shingle_sets: pa.ChunkedArray, is_query: np.ndarray) -> np.ndarray:
    """Count the shingles that each query set shares with every other set."""
    shingles, lengths = flatten_list_column(shingle_sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(lengths)), lengths)[order]
    _, counts = np.unique(shingles[order], return_counts=True)
    set_indices = set_indices[np.repeat(counts > 1, counts)]
    columns = np.repeat(np.arange(np.count_nonzero(counts > 1)), counts[counts > 1])
    overlaps = np.zeros((np.count_nonzero(is_query), len(lengths)), np.int64)
    for batch in iter_run_slices(columns // _COLUMNS_PER_BATCH):
        incidence = np.zeros((len(lengths), _COLUMNS_PER_BATCH), np.float32)
        incidence[set_indices[batch], columns[batch] % _COLUMNS_PER_BATCH] = 1
        overlaps += (incidence[is_query] @ incidence.T).astype(np.int64)
    return overlaps


def _find_spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce to at most one link per node, preserving connectivity, by hooking and shortcutting."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        roots = roots[roots]
    return nodes[roots], nodes
