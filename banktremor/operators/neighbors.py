"""Exact k-nearest-neighbour search for 2D points, using equi-joins on a density-adaptive grid.

A grid at ``level`` L has square cells of side 2^L. Each location is searched at the coarsest level where its cell
has at most ``k`` points. The surrounding 3x3 block covers the dense parent cell, so it yields enough candidates to
set a search radius. A second join checks the cells in the outer rings that this radius overlaps.

At most ``k`` locations search from each cell, so a point is compared with a bounded number of locations per level.
The cost stays linear for both dense and sparse data. Points with identical coordinates count as one location.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.functions.numbers import is_finite
from banktremor.operators.joins import lookup
from banktremor.operators.ranking import top_k
from banktremor.workspace import stage_as_parquet

_LOCATION_KEY = ["x", "y"]
_CELL_KEY = ["level", "cell_x", "cell_y"]
_NEAREST_FIRST = ["distance", "neighbor"]

# Cell indices must fit in 64 bits, which limits how many times the full extent can be subdivided.
_MAX_DEPTH = 60
_LEVELS_PER_PASS = 10
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbors(points: DataFrame, k: int, key: str, x: str, y: str) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point as ``rank_no``, ``neighbor`` and ``distance``.

    ``key`` must be unique, and ties are broken by ascending key. If there are fewer than ``k`` other points, all are
    returned. Points without finite coordinates are excluded, both as query points and as neighbours.
    """
    points = points.select(
        key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    points = stage_as_parquet(points).filter(
        is_finite(F.col("x")) & is_finite(F.col("y"))
    )
    candidates = stage_as_parquet(
        top_k(points, [key], k + 1, _LOCATION_KEY).withColumnRenamed(key, "neighbor")
    )
    locations = _assign_grid_levels(candidates, k)
    levels = F.lit(
        [level for (level,) in locations.select("level").distinct().collect()]
    ).cast("array<int>")
    grid = _assign_grid_cells(candidates.drop("rank_no"), levels).withColumnsRenamed(
        {"x": "to_x", "y": "to_y"}
    )

    def join_candidates(cells: DataFrame) -> DataFrame:
        dx = F.col("to_x") - F.col("x")
        dy = F.col("to_y") - F.col("y")
        distance = F.sqrt(dx * dx + dy * dy).alias("distance")
        return lookup(cells, grid, _CELL_KEY, "inner").select(
            *_LOCATION_KEY, "level", "neighbor", distance
        )

    center_x = _cell_index(F.col("x"))
    center_y = _cell_index(F.col("y"))
    inner_cells = _explode_cell_ranges(
        locations, (center_x - 1, center_x + 1), (center_y - 1, center_y + 1)
    )
    inner_matches = stage_as_parquet(
        top_k(join_candidates(inner_cells), _NEAREST_FIRST, k + 1, _LOCATION_KEY).drop(
            "rank_no"
        )
    )

    radii = inner_matches.groupBy(*_LOCATION_KEY, "level").agg(
        (F.max("distance") * (1 + _ROUNDING_TOLERANCE)).alias("radius")
    )
    cell_ranges = [
        (
            _cell_index(F.col(axis) - F.col("radius")),
            _cell_index(F.col(axis) + F.col("radius")),
        )
        for axis in _LOCATION_KEY
    ]
    ring_no = F.greatest(
        F.abs(F.col("cell_x") - center_x), F.abs(F.col("cell_y") - center_y)
    )
    matches = top_k(
        inner_matches.unionByName(
            join_candidates(
                _explode_cell_ranges(radii, *cell_ranges).filter(ring_no > 1)
            )
        ),
        _NEAREST_FIRST,
        k + 1,
        _LOCATION_KEY,
    )

    neighbor_lists = matches.groupBy(*_LOCATION_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*_NEAREST_FIRST))).alias("nearest")
    )
    neighbors = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbor"] != F.col(key)), 1, k
    )
    ranked = lookup(points, neighbor_lists, _LOCATION_KEY, "inner").select(
        key, F.posexplode(neighbors).alias("place", "other")
    )
    return ranked.select(
        key, (F.col("place") + 1).alias("rank_no"), "other.neighbor", "other.distance"
    )


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(2.0, "level"))


def _assign_grid_cells(points: DataFrame, levels: Column) -> DataFrame:
    """Return one row per point and grid level, with the point's cell indices."""
    cell_cols = {"cell_x": _cell_index(F.col("x")), "cell_y": _cell_index(F.col("y"))}
    return points.withColumn("level", F.explode(levels)).withColumns(cell_cols)


def _explode_cell_ranges(
    locations: DataFrame, x_range: tuple[Column, Column], y_range: tuple[Column, Column]
) -> DataFrame:
    return locations.withColumn("cell_x", F.explode(F.sequence(*x_range))).withColumn(
        "cell_y", F.explode(F.sequence(*y_range))
    )


def _assign_grid_levels(candidates: DataFrame, k: int) -> DataFrame:
    """Assign each distinct location the coarsest ``level`` at which its cell has at most ``k`` points.

    Only locations still in dense cells continue to the next, finer pass.
    """
    extent = candidates.select(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0]
    max_level = math.frexp(extent or 1)[1]
    unassigned = candidates
    assigned_dfs = []
    for upper_level in range(max_level, max_level - _MAX_DEPTH, -_LEVELS_PER_PASS):
        grid = _assign_grid_cells(
            unassigned,
            F.sequence(F.lit(upper_level - _LEVELS_PER_PASS + 1), F.lit(upper_level)),
        )
        sparse_cells = (
            grid.groupBy(*_CELL_KEY)
            .count()
            .filter(
                (F.col("count") <= k) | (F.col("level") == max_level - _MAX_DEPTH + 1)
            )
        )
        level = F.max(F.when(F.isnotnull("count"), F.col("level"))).alias("level")
        point_levels = stage_as_parquet(
            lookup(grid, sparse_cells, _CELL_KEY)
            .groupBy(*candidates.columns)
            .agg(level)
        )
        assigned_dfs.append(
            point_levels.filter(F.isnotnull("level") & (F.col("rank_no") == 1)).select(
                *_LOCATION_KEY, "level"
            )
        )
        if (
            unassigned := point_levels.filter(F.isnull("level")).drop("level")
        ).isEmpty():
            break
    return reduce(DataFrame.unionByName, assigned_dfs)
