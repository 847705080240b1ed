"""Exact k-nearest neighbours in low dimensions, without comparing all pairs.

The space is recursively split at quartiles until no cell exceeds the size limit. Searching a
point's own cell gives an upper bound on the distance to its true neighbours, and a second pass
searches only the cells within that radius.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.operators.relational import null_safe_join
from scorebox.sources.scratch import materialize

_POINTS_PER_CELL = 512
_QUERIES_PER_BLOCK = 256
# Tolerance for floating-point error between a Euclidean distance and the same gap along one axis.
_RADIUS_MARGIN = 1e-12


def nearest_neighbours(
    points_df: DataFrame, k: int, cell_size: int = _POINTS_PER_CELL
) -> DataFrame:
    """Return the k nearest other rows for each (id, point) row, by Euclidean distance.

    Ids are strings and points are arrays of doubles. Returns (id, place, neighbour, distance), with
    ties broken by the smaller neighbour id. Rows with identical points share one search.
    """
    points_df = materialize(points_df.select("id", "point"))
    # Fetch k + 1 neighbours throughout, because each row also matches itself.
    limit = k + 1
    unique_points_df = (
        _top_n_per_key(points_df, "point", ["id"], limit)
        .groupBy("point")
        .agg(F.collect_list("id").alias("ids"))
    )
    index_df, splits_by_level = _partition_space(
        unique_points_df, max(cell_size, limit)
    )

    local_knn_df = _search_cells(index_df, index_df, limit)
    radius = F.coalesce(F.get("distances", k), "radius") + _RADIUS_MARGIN
    query_df = local_knn_df.select(
        "point", radius.alias("radius"), F.lit("").alias("cell")
    )
    for splits_df in splits_by_level:
        query_df = _route_to_child_cells(query_df, splits_df, F.col("radius")).select(
            *query_df.columns
        )

    neighbour_cols = F.inline(F.arrays_zip("neighbours", "distances")).alias(
        "neighbour", "distance"
    )
    candidates_df = _search_cells(query_df, index_df, limit).select(
        "point", neighbour_cols
    )
    order_by = ["distance", "neighbour"]
    nearest_df = _top_n_per_key(candidates_df, "point", order_by, limit).drop("place")
    pairs_df = null_safe_join(points_df, nearest_df, ["point"]).where("id <> neighbour")
    return _top_n_per_key(pairs_df, "id", order_by, k).select(
        "id", "place", "neighbour", "distance"
    )


def _top_n_per_key(df: DataFrame, key: str, order_by: list[str], n: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def _partition_space(
    points_df: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a ``cell``, and return the indexed points and the splits at each level.

    A point's ``radius`` is the diagonal of the last oversized cell that contained it, which is
    guaranteed to cover enough neighbours even if its own cell is sparse.
    """
    index_df = materialize(
        points_df.withColumns({"cell": F.lit(""), "radius": F.lit(float("inf"))})
    )
    splits_by_level = []
    while not (splits_df := materialize(_cuts(index_df, cell_size))).isEmpty():
        splits_by_level.append(splits_df)
        routed_df = _route_to_child_cells(index_df, splits_df, F.lit(0.0))
        routed_df = routed_df.withColumn("radius", F.coalesce("diagonal", "radius"))
        index_df = materialize(routed_df.select(*index_df.columns))
    return index_df, splits_by_level


def _cuts(index_df: DataFrame, cell_size: int) -> DataFrame:
    """Return each oversized cell's diagonal, widest axis and split points along that axis."""
    low, high = F.min("at"), F.max("at")
    quartiles = F.array_remove(
        F.array_distinct(F.percentile_approx("at", [0.25, 0.5, 0.75])), high
    )
    splits = F.when(F.array_size(quartiles) > 0, quartiles).otherwise(
        F.array((low + high) / 2)
    )
    return (
        index_df.select("cell", F.posexplode("point").alias("axis", "at"))
        .groupBy("cell", "axis")
        .agg(
            F.count("*").alias("sites"),
            (high - low).alias("width"),
            splits.alias("cuts"),
        )
        .where(F.col("sites") > cell_size)
        .groupBy("cell")
        .agg(
            F.sqrt(F.sum(F.col("width") ** 2)).alias("diagonal"),
            F.max(F.struct("width", "axis", "cuts")).alias("widest"),
        )
        .select("cell", "diagonal", "widest.axis", "widest.cuts")
    )


def _route_to_child_cells(
    df: DataFrame, splits_df: DataFrame, radius: Column
) -> DataFrame:
    """Route each row of a split cell to every child cell within ``radius`` of its point."""
    coordinate = F.get("point", "axis")

    def get_child_index(value: Column) -> Column:
        return F.array_size(F.filter("cuts", lambda split: split < value))

    children = F.sequence(
        get_child_index(coordinate - radius), get_child_index(coordinate + radius)
    )
    return (
        df.join(splits_df, "cell", "left")
        .withColumn("part", F.explode_outer(children))
        .withColumn("cell", F.concat_ws("", "cell", "part"))
    )


def _search_cells(query_df: DataFrame, index_df: DataFrame, limit: int) -> DataFrame:
    """Find each query point's nearest ``neighbours`` within its cell, and their ``distances``."""

    def search_cell(query_pdf: pd.DataFrame, index_pdf: pd.DataFrame) -> pd.DataFrame:
        index_pdf = index_pdf.explode("ids").sort_values("ids")
        ids = index_pdf["ids"].to_numpy()
        index_points = np.stack(index_pdf["home"])
        neighbours, distances = [], []
        for start in range(0, len(query_pdf), _QUERIES_PER_BLOCK):
            block = np.stack(
                query_pdf["point"].iloc[start : start + _QUERIES_PER_BLOCK]
            )
            distance_matrix = np.linalg.norm(block[:, None] - index_points, axis=2)
            nearest = np.argsort(distance_matrix, axis=1, kind="stable")[:, :limit]
            neighbours.extend(ids[nearest])
            distances.extend(np.take_along_axis(distance_matrix, nearest, axis=1))
        return query_pdf[["point", "radius"]].assign(
            neighbours=neighbours, distances=distances
        )

    renamed_df = index_df.select(
        F.col("cell").alias("address"), F.col("point").alias("home"), "ids"
    )
    return (
        query_df.select("cell", "point", "radius")
        .groupBy("cell")
        .cogroup(renamed_df.groupBy("address"))
        .applyInPandas(
            search_cell,
            "point ARRAY<DOUBLE>, radius DOUBLE, neighbours ARRAY<STRING>, distances ARRAY<DOUBLE>",
        )
    )
