"""Geospatial operators for area boundaries: attribute joins, projection and neighbour search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.functions.geometry import (
    compute_centroid,
    is_valid_geometry,
    project_geometry,
    project_vertex,
    compute_ring_moments,
)
from banktremor.functions.strings import trimmed
from banktremor.operators.joins import lookup
from banktremor.operators.neighbors import nearest_neighbors


def join_to_boundaries(
    boundaries: DataFrame,
    metrics: DataFrame,
    how: str = "left",
    ignore_case: bool = False,
) -> DataFrame:
    """Join metrics to boundaries, matching ``stname`` to the trimmed ``name`` and on any other shared columns.

    Areas without a boundary are dropped. With ``ignore_case``, 'District of' also matches 'District Of'.
    """
    shared_cols = [name for name in metrics.columns if name in boundaries.columns]
    normalize_case = F.lower if ignore_case else F.col
    regions = boundaries.withColumn("name", trimmed("name")).withColumn(
        "stname", normalize_case("name")
    )
    metrics = metrics.withColumn("stname", normalize_case("stname"))
    return lookup(regions, metrics, ["stname", *shared_cols], how).drop("stname")


def filter_to_mapped_areas(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Keep rows whose ``stname`` matches a boundary name, ignoring case."""
    boundary_names = boundaries.select(
        F.lower(trimmed("name")).alias("_mapped")
    ).distinct()
    return df.join(boundary_names, F.lower("stname") == F.col("_mapped"), "left_semi")


def _explode_rings(boundaries: DataFrame) -> DataFrame:
    return (
        boundaries.filter(is_valid_geometry(F.col("geometry")))
        .select("geoid", F.posexplode("geometry").alias("polygon_no", "polygon"))
        .select("geoid", "polygon_no", F.posexplode("polygon").alias("ring_no", "ring"))
    )


def project_equal_area(boundaries: DataFrame) -> DataFrame:
    """Return one row per vertex of each valid geometry, with 1-based indices and projected coordinates in metres."""
    vertices = _explode_rings(boundaries).select(
        "*", F.posexplode("ring").alias("vertex_no", "vertex")
    )
    indices = [
        (F.col(name) + 1).alias(name) for name in ("polygon_no", "ring_no", "vertex_no")
    ]
    return vertices.withColumn("point", project_vertex(F.col("vertex"))).select(
        "geoid", *indices, "point.*"
    )


def region_centroids(boundaries: DataFrame) -> DataFrame:
    """Replace ``geometry`` with its ``area_m2``, ``centroid_x`` and ``centroid_y`` in the equal-area projection.

    Exterior rings are added and holes are subtracted. Each row is computed independently, without a shuffle.
    """
    geometry = F.col("geometry")
    moments_df = boundaries.withColumn(
        "_masses",
        F.when(
            is_valid_geometry(geometry),
            compute_ring_moments(project_geometry(geometry)),
        ),
    )
    fields = {"area_m2": "area", "centroid_x": "x", "centroid_y": "y"}
    return (
        moments_df.withColumn("_centre", compute_centroid(F.col("_masses")))
        .withColumns({name: F.col("_centre")[field] for name, field in fields.items()})
        .drop("geometry", "_masses", "_centre")
    )


def nearest_areas(
    areas: DataFrame, k: int, x: str = "centroid_x", y: str = "centroid_y"
) -> DataFrame:
    """Find each area's ``k`` nearest neighbours in projected metres. There is no distance limit, so islands qualify."""
    neighbors = nearest_neighbors(areas, k, "geoid", x, y)
    return neighbors.withColumnsRenamed(
        {"neighbor": "neighbor_geoid", "distance": "distance_m"}
    )


def geometry_profile(boundaries: DataFrame) -> DataFrame:
    """Replace ``geometry`` with its polygon, hole and vertex counts and its bounding box."""
    rings = F.flatten("geometry")
    vertices = F.flatten(rings)
    longitudes = F.transform(vertices, lambda vertex: F.get(vertex, 0))
    latitudes = F.transform(vertices, lambda vertex: F.get(vertex, 1))
    counts = {
        "n_polygons": F.array_size("geometry"),
        "n_holes": F.array_size(rings) - F.array_size("geometry"),
        "n_vertices": F.array_size(vertices),
    }
    bbox = {
        "min_lon": F.array_min(longitudes),
        "min_lat": F.array_min(latitudes),
        "max_lon": F.array_max(longitudes),
        "max_lat": F.array_max(latitudes),
    }
    return (
        boundaries.withColumns({**counts, **bbox})
        .fillna(0, list(counts))
        .drop("geometry")
    )


def shared_borders(boundaries: DataFrame) -> DataFrame:
    """Return each ordered pair of adjacent areas with its ``shared_segments`` count.

    Areas are matched by an equi-join on border segments, so the cost scales with the number of vertices rather than
    the number of possible pairs. Areas that touch at a single vertex are not considered adjacent.
    """
    vertices = _explode_rings(boundaries).select(
        "geoid", "ring", F.posexplode("ring").alias("position", "vertex")
    )
    current, previous = (
        F.struct(F.get(vertex, 0).alias("lon"), F.get(vertex, 1).alias("lat"))
        for vertex in (F.col("vertex"), F.get("ring", F.col("position") - 1))
    )
    segments = (
        vertices.filter((F.col("position") > 0) & (current != previous))
        .select(
            "geoid",
            F.least(current, previous).alias("a"),
            F.greatest(current, previous).alias("b"),
        )
        .select("geoid", "a.*", "b.*")
        .toDF("geoid", "lon_a", "lat_a", "lon_b", "lat_b")
        .distinct()
    )
    return (
        segments.join(
            segments.withColumnRenamed("geoid", "neighbor_geoid"), segments.columns[1:]
        )
        .filter(F.col("geoid") != F.col("neighbor_geoid"))
        .groupBy("geoid", "neighbor_geoid")
        .agg(F.count("*").alias("shared_segments"))
    )
