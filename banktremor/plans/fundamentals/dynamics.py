"""Panel dynamics: recovery after bad years and feature drift."""

from pyspark.sql import DataFrame, SparkSession

from banktremor.models.features import CURRENT_FINANCIAL_FEATURES
from banktremor.operators.cleaning import available_columns
from banktremor.operators.inference import distribution_shift
from banktremor.operators.reports import recovery_curve
from banktremor.operators.reshaping import unpivot_metrics
from banktremor.plans.fundamentals.panel import labeled_panel


def return_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many years an area's return on assets takes to recover after a bad year."""
    return recovery_curve(labeled_panel(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each financial feature's distribution across areas."""
    panel = labeled_panel(spark, data_dir)
    long_df = unpivot_metrics(
        panel, ["year"], available_columns(panel, CURRENT_FINANCIAL_FEATURES), "feature"
    )
    return distribution_shift(long_df, ["feature"])
