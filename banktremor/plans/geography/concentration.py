"""Geographic concentration of stress: mean comparisons, spatial autocorrelation and contiguous clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.operators.autocorrelation import (
    equal_weight_moran,
    global_moran,
    local_moran,
    local_significance,
    neighbor_spillover,
)
from banktremor.operators.clusters import contiguous_clusters
from banktremor.operators.inference import compare_group_means, compare_with_rest
from banktremor.operators.maps import join_to_boundaries, nearest_areas
from banktremor.operators.panel import with_leads
from banktremor.operators.periods import filter_period_range
from banktremor.operators.reports import bad_period_share
from banktremor.operators.scan import SIMULATIONS, scan_circles
from banktremor.operators.significance import LEVEL, with_q_values, with_student_test
from banktremor.plans.fundamentals.panel import REPORT_YEARS, labeled_panel
from banktremor.plans.geography.maps import (
    NEAREST_AREAS,
    area_adjacency,
    area_centroids,
    bad_year_share_map,
)
from banktremor.sources.tables import read_table
from banktremor.workspace import run_concurrently, materialize, stage_as_parquet

SCANNED_NEIGHBORS = 15


def _join_boundaries(
    spark: SparkSession, data_dir: str, metrics_df: DataFrame
) -> DataFrame:
    boundaries = read_table(spark, data_dir, "boundaries").select(
        "geoid", "name", "division"
    )
    return join_to_boundaries(boundaries, metrics_df, "inner")


def area_mean_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each area's mean severity differs from that of all other areas."""
    tests = compare_with_rest(
        labeled_panel(spark, data_dir), "stname", "severity"
    ).drop("std_error")
    return tests.withColumnsRenamed({"n": "n_years", "mean": "mean_severity"})


def division_mean_comparison(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Compare geographic divisions pairwise by the mean bad-year share of their areas."""
    return _compare_divisions(
        spark, data_dir, filter_period_range(labeled_panel(spark, data_dir), *years)
    )


def _compare_divisions(
    spark: SparkSession, data_dir: str, panel: DataFrame
) -> DataFrame:
    return compare_group_means(
        _join_boundaries(spark, data_dir, bad_period_share(panel)),
        "division",
        "bad_year_share",
    )


def group_difference_significance(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = REPORT_YEARS,
    level: float = LEVEL,
) -> DataFrame:
    """Test mean differences for areas and division pairs, controlling the false discovery rate at ``level``.

    The tests in ``area_mean_tests`` and ``division_mean_comparison`` are corrected as separate families. Confidence
    intervals and p-values use Student's t-distribution, which matters for areas with few years of data.
    """
    panel = materialize(
        labeled_panel(spark, data_dir).select("stname", "year", "severity", "bad_year")
    )
    area_tests, division_tests = run_concurrently(
        spark,
        lambda: compare_with_rest(panel, "stname", "severity"),
        lambda: _compare_divisions(spark, data_dir, filter_period_range(panel, *years)),
    )
    comparison_cols = ["family", "name_a", "name_b", "difference"]
    welch_cols = ["welch_t", "welch_df"]
    area_diff = F.col("mean") - F.col("rest_mean")
    division_diff = F.col("mean_a") - F.col("mean_b")
    area_tests = area_tests.select(
        F.lit("area"), "stname", F.lit("(rest)"), area_diff, *welch_cols, "std_error"
    )
    division_tests = division_tests.select(
        F.lit("division"),
        "division_a",
        "division_b",
        division_diff,
        *welch_cols,
        "std_error"
    )
    tests = area_tests.union(division_tests).toDF(
        *comparison_cols, *welch_cols, "std_error"
    )
    tests = with_q_values(
        with_student_test(tests, "difference", "std_error", "welch_df", level),
        comparison_cols[:1],
        comparison_cols[1:3],
    )
    is_significant = F.coalesce(F.col("q_value") < level, F.lit(False)).alias(
        "is_significant"
    )
    return tests.select(
        *comparison_cols,
        *welch_cols,
        "ci_low",
        "ci_high",
        "p_value",
        "q_value",
        is_significant
    )


def nearest_neighbor_moran(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = REPORT_YEARS,
    k: int = NEAREST_AREAS,
) -> DataFrame:
    """Compute global and local Moran's I for bad-year share using k-nearest-neighbour weights, including islands."""
    share_map = bad_year_share_map(spark, data_dir, years).select(
        "geoid", "bad_year_share", "label_x", "label_y"
    )
    areas = stage_as_parquet(share_map).dropna(subset="label_x")
    neighbor_pairs = stage_as_parquet(
        nearest_areas(areas, k, "label_x", "label_y").select("geoid", "neighbor_geoid")
    )
    return equal_weight_moran(areas, neighbor_pairs, "bad_year_share")


def bad_year_scan(
    spark: SparkSession,
    data_dir: str,
    k: int = SCANNED_NEIGHBORS,
    simulations: int = SIMULATIONS,
    seed: int = 0,
) -> DataFrame:
    """Detect bad-year clusters in each year using a circular spatial scan statistic.

    Each circle contains an area and up to ``k`` nearest neighbours, so islands are included. Rows with ``is_peak`` and
    a small ``p_value`` are the clusters to report. Areas missing a centroid or that year's ROA change are excluded.
    """
    centroids = stage_as_parquet(
        area_centroids(spark, data_dir).select("geoid", "centroid_x", "centroid_y")
    ).dropna()
    labels = (
        labeled_panel(spark, data_dir)
        .dropna(subset="droa")
        .select("stname", "year", "bad_year")
    )
    area_years = _join_boundaries(spark, data_dir, labels).join(
        centroids, "geoid", "left_semi"
    )
    circles = scan_circles(
        area_years, nearest_areas(centroids, k), "bad_year", "year", simulations, seed
    )
    return circles.withColumnsRenamed(
        {"n_units": "n_areas", "n_cases": "n_bad", "expected_cases": "expected_bad"}
    )


def global_moran_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each year's ROA changes for spatial autocorrelation using global Moran's I."""
    roa_changes = (
        labeled_panel(spark, data_dir).select("stname", "year", "droa").dropna()
    )
    return global_moran(
        _join_boundaries(spark, data_dir, roa_changes),
        area_adjacency(spark, data_dir),
        "droa",
    )


def local_moran_hot_spots(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Find hot spots, cold spots and spatial outliers in mean severity using local Moran's I."""
    panel = filter_period_range(labeled_panel(spark, data_dir), *years)
    severities = (
        panel.groupBy("stname").agg(F.avg("severity").alias("avg_severity")).dropna()
    )
    return local_moran(
        _join_boundaries(spark, data_dir, severities),
        area_adjacency(spark, data_dir),
        "avg_severity",
    )


def local_moran_significance(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Estimate an upper-tail p-value for the severity of each area's neighbours."""
    return local_significance(local_moran_hot_spots(spark, data_dir, years))


def bad_year_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's clusters of contiguous areas with a bad-year label."""
    bad_years = (
        labeled_panel(spark, data_dir)
        .filter(F.col("bad_year") == 1)
        .select("stname", "year", "severity")
    )
    return contiguous_clusters(
        _join_boundaries(spark, data_dir, bad_years),
        area_adjacency(spark, data_dir),
        "severity",
    )


def neighbor_stress_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next year's bad-year rate, grouped by whether none, some or most neighbours had a bad year."""
    labels = (
        labeled_panel(spark, data_dir)
        .dropna(subset="droa")
        .select("stname", "year", "bad_year")
    )
    area_years = _join_boundaries(
        spark, data_dir, with_leads(labels, ["bad_year"], [1])
    )
    return neighbor_spillover(area_years, area_adjacency(spark, data_dir))
