"""Boundary geometry and datasets for the static maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.operators.dashboard import share_map_dataset
from banktremor.operators.maps import (
    join_to_boundaries,
    nearest_areas,
    project_equal_area,
    region_centroids,
    shared_borders,
)
from banktremor.operators.periods import NamedWindows, filter_period_range
from banktremor.operators.reports import window_stress
from banktremor.plans.fundamentals.panel import REPORT_YEARS, labeled_panel
from banktremor.plans.stress.build import score_panel_without_news
from banktremor.sources.tables import read_table

CRISIS_WINDOWS = {"2008-2010": (2008, 2010), "2023": (2023, 2023), "full": None}
NEAREST_AREAS = 8


def boundary_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every boundary vertex from degrees to metres using an equal-area projection."""
    return project_equal_area(read_table(spark, data_dir, "boundaries"))


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surface area and centroid of each area, accounting for holes and islands."""
    return region_centroids(
        read_table(spark, data_dir, "boundaries").select("geoid", "stusps", "geometry")
    )


def area_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of areas that share a border."""
    return shared_borders(read_table(spark, data_dir, "boundaries"))


def area_nearest_neighbors(
    spark: SparkSession, data_dir: str, k: int = NEAREST_AREAS
) -> DataFrame:
    """Find each area's ``k`` nearest neighbours by centroid, for spatial weights that do not require adjacency."""
    return nearest_areas(area_centroids(spark, data_dir), k)


def bad_year_share_map(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Build map data with each area's bad-year share and the label coordinates for its abbreviation."""
    panel = filter_period_range(labeled_panel(spark, data_dir), *years)
    return share_map_dataset(panel, read_table(spark, data_dir, "boundaries"))


def crisis_window_stress_map(
    spark: SparkSession, data_dir: str, windows: NamedWindows = CRISIS_WINDOWS
) -> DataFrame:
    """Compute each area's bad-year rate and mean stress per crisis window and overall, using only fundamentals."""
    window_name = F.explode(F.lit(list(windows))).alias("window_name")
    area_windows = read_table(spark, data_dir, "boundaries").select(
        "geoid", "name", window_name
    )
    stress_metrics = window_stress(score_panel_without_news(spark, data_dir), windows)
    return (
        join_to_boundaries(area_windows, stress_metrics)
        .drop("name")
        .fillna({"n_years": 0, "n_scored": 0})
    )
