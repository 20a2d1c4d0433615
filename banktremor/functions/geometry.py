"""Planar geometry and map projection on arrays nested as polygons, rings, vertices and [longitude, latitude]."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from banktremor.functions.numbers import is_finite

GEOMETRY_TYPE = "array<array<array<array<double>>>>"

# The parameters of the US National Atlas equal-area projection (EPSG:2163).
EARTH_RADIUS_M = 6370997.0
CENTRE_LATITUDE = 45.0
CENTRE_LONGITUDE = -100.0

_ANTIPODE_TOLERANCE = 1e-15
_AREA_TOLERANCE = 1e-12


def is_valid_geometry(geometry: Column) -> Column:
    """Return whether a geometry is non-empty and consists of closed rings of at least four finite vertices."""

    def is_valid_vertex(vertex: Column) -> Column:
        return (
            (F.size(vertex) == 2)
            & is_finite(F.get(vertex, 0))
            & is_finite(F.get(vertex, 1))
        )

    def is_valid_ring(ring: Column) -> Column:
        is_closed = F.get(ring, 0) == F.get(ring, F.size(ring) - 1)
        return (F.size(ring) >= 4) & is_closed & F.forall(ring, is_valid_vertex)

    def is_valid_polygon(polygon: Column) -> Column:
        return (F.size(polygon) > 0) & F.forall(polygon, is_valid_ring)

    return F.coalesce(
        (F.size(geometry) > 0) & F.forall(geometry, is_valid_polygon), F.lit(False)
    )


def project_vertex(vertex: Column) -> Column:
    """Project a vertex to ``struct(x, y)`` in metres. Both fields are null at the projection centre's antipode.

    Uses the spherical Lambert azimuthal equal-area projection (Snyder 1987, chapter 24).
    """
    sin_centre = math.sin(math.radians(CENTRE_LATITUDE))
    cos_centre = math.cos(math.radians(CENTRE_LATITUDE))
    dlon = F.radians(F.get(vertex, 0) - CENTRE_LONGITUDE)
    lat = F.radians(F.get(vertex, 1))
    sin_lat = F.sin(lat)
    cos_lat_cos_dlon = F.cos(lat) * F.cos(dlon)
    denominator = 1 + sin_centre * sin_lat + cos_centre * cos_lat_cos_dlon
    scale = F.when(
        denominator > _ANTIPODE_TOLERANCE, EARTH_RADIUS_M * F.sqrt(2 / denominator)
    )
    return F.struct(
        (scale * F.cos(lat) * F.sin(dlon)).alias("x"),
        (scale * (cos_centre * sin_lat - sin_centre * cos_lat_cos_dlon)).alias("y"),
    )


def project_geometry(geometry: Column) -> Column:
    """Apply ``project_vertex`` to every vertex of a geometry."""
    return F.transform(
        geometry,
        lambda polygon: F.transform(
            polygon, lambda ring: F.transform(ring, project_vertex)
        ),
    )


def _make_moments(area: Column, x: Column, y: Column) -> Column:
    return F.struct(area.alias("area"), x.alias("x"), y.alias("y"))


def _add_moments(a: Column, b: Column) -> Column:
    return _make_moments(a["area"] + b["area"], a["x"] + b["x"], a["y"] + b["y"])


def _zero_moments() -> Column:
    return _make_moments(F.lit(0.0), F.lit(0.0), F.lit(0.0))


def _compute_signed_moments(ring: Column, position: Column) -> Column:
    """Compute a ring's signed area and first moments: positive for an exterior ring, negative for a hole.

    The sign is independent of winding order. Fan triangulation from the first vertex avoids the precision
    loss of multiplying raw map coordinates.
    """
    origin = F.get(ring, 0)

    def compute_triangle_moments(a: Column, index: Column) -> Column:
        b = F.get(ring, F.least(index + 1, F.size(ring) - 1))
        ax, ay, bx, by = (
            vertex[axis] - origin[axis] for vertex in (a, b) for axis in "xy"
        )
        area = (ax * by - bx * ay) / 2
        return _make_moments(area, area * (ax + bx) / 3, area * (ay + by) / 3)

    def finalize_moments(total: Column) -> Column:
        sign = F.signum(total["area"]) * F.when(position == 0, 1).otherwise(-1)
        moments = [sign * (total[axis] + total["area"] * origin[axis]) for axis in "xy"]
        return _make_moments(sign * total["area"], *moments)

    return F.aggregate(
        F.transform(ring, compute_triangle_moments),
        _zero_moments(),
        _add_moments,
        finalize_moments,
    )


def compute_ring_moments(projected: Column) -> Column:
    """Compute the signed area and first moments of every ring in a projected geometry."""
    return F.flatten(
        F.transform(
            projected, lambda polygon: F.transform(polygon, _compute_signed_moments)
        )
    )


def compute_centroid(ring_moments: Column) -> Column:
    """Reduce ``compute_ring_moments`` output to the total area and centroid, as ``struct(area, x, y)``.

    Returns null if the net area is negligible or negative.
    """
    max_area = F.array_max(ring_moments["area"])

    def to_centroid(total: Column) -> Column:
        area = total["area"]
        has_area = area > F.abs(max_area) * _AREA_TOLERANCE
        return F.when(
            has_area, _make_moments(area, total["x"] / area, total["y"] / area)
        )

    return F.aggregate(ring_moments, _zero_moments(), _add_moments, to_centroid)
