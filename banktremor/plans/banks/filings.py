"""Jobs that maintain each bank's latest filings and run the panel analyses at bank-quarter grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.models.features import BANK_FEATURES
from banktremor.models.stress import SAME_QUARTER, two_stage_score
from banktremor.operators.banks import (
    REPORT_KEY,
    REPORT_RECENCY,
    build_bank_panel,
    get_latest_filings,
    label_failures_by_horizon,
    get_headquarters,
    market_concentration,
    reconcile_totals,
    rollup_to_region,
)
from banktremor.operators.metrics import classification_metrics, sketch_roc_auc
from banktremor.operators.monitoring import RULE_POLICIES, build_watchlist
from banktremor.operators.panel import BANK_QUARTER
from banktremor.operators.quantiles import sketch_quantiles
from banktremor.operators.reshaping import split_into_batches, unpivot_metrics
from banktremor.plans.fundamentals.panel import fundamentals_clean
from banktremor.sources.keyed_table import KeyedTable
from banktremor.sources.tables import SCHEMAS, read_table
from banktremor.workspace import materialize, new_scratch_path


def filings_table(
    spark: SparkSession, table_dir: str, n_buckets: int = 4
) -> KeyedTable:
    """Return the latest-filings table, partitioned by quarter and bucket. Late-arriving older filings are ignored."""
    return KeyedTable(
        spark,
        table_dir,
        SCHEMAS["filings"],
        REPORT_KEY,
        F.col("repdte"),
        REPORT_RECENCY,
        n_buckets,
    )


def filings_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert original, amended and resent filings into the latest-filings table in batches.

    The result is independent of batch boundaries and order, so an interrupted load can safely be rerun.
    """
    table = filings_table(spark, table_dir or new_scratch_path(spark, "filings"))
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "filings"), F.col("filing_id"), n_batches
    ):
        table.upsert(batch_df)
    return table.read().select(
        *REPORT_KEY, "filing_id", "filed_at", "asset", "netinc", "dep", "nim"
    )


def area_rollup_from_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bank filings by headquarters area and year, as an alternative source for the panel."""
    return rollup_to_region(
        read_table(spark, data_dir, "filings"),
        read_table(spark, data_dir, "institutions"),
    )


def filings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile area totals from filings with the annual fundamentals to show where filings could replace them."""
    return reconcile_totals(
        materialize(area_rollup_from_filings(spark, data_dir)),
        fundamentals_clean(spark, data_dir),
    )


def deposit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deposit market concentration per headquarters area and quarter."""
    filings_df = get_latest_filings(read_table(spark, data_dir, "filings"))
    with_area_df = filings_df.join(
        get_headquarters(read_table(spark, data_dir, "institutions")), "cert"
    )
    return market_concentration(with_area_df, "dep", ["stname", "repdte"])


def bank_quarter_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the panel's features and tail labels for every bank and quarter."""
    return build_bank_panel(read_table(spark, data_dir, "filings")).select(
        *REPORT_KEY,
        "roa",
        "roa_l1",
        "droa",
        "droa_l1",
        "dasset",
        "ddep",
        "nim",
        "bad_quarter",
        "severity"
    )


def _score_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_stage_score(
        materialize(bank_quarter_panel(spark, data_dir)), BANK_FEATURES, SAME_QUARTER
    )


def bank_stress_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a two-stage stress score for every bank and quarter."""
    scored_df = _score_banks(spark, data_dir)
    return scored_df.select(
        *REPORT_KEY, "bad_quarter", "p_bad_quarter", "sev_hat", "stress_score"
    )


def bank_failure_backtest(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (1, 2, 4, 8),
    observed_until: str | None = None,
) -> DataFrame:
    """Backtest the stress score, severity and low ROA as predictors of bank failure at each horizon.

    Only horizons fully covered by the failure records are evaluated. The score is never trained on failures.
    """
    scored_df = _score_banks(spark, data_dir).dropna(subset="stress_score")
    labeled_df = label_failures_by_horizon(
        scored_df, read_table(spark, data_dir, "failures"), horizons, observed_until
    )
    signals = {
        "stress_score": "stress_score",
        "severity": "severity",
        "low_roa": -F.col("roa"),
    }
    unpivoted_df = unpivot_metrics(labeled_df, ["horizon", "fails"], signals, "signal")
    metrics_df = classification_metrics(
        unpivoted_df, "fails", "value", ["signal", "horizon"]
    )
    count_cols = [
        F.col("n_rows").alias("n_reports"),
        F.col("n_bad").alias("n_before_failure"),
    ]
    return metrics_df.select(
        "signal", "horizon", *count_cols, "roc_auc", "average_precision"
    )


def bank_watchlist_by_area(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Select the ``k`` banks per area and quarter with the worst ROA change in their previous filing."""
    panel_df = bank_quarter_panel(spark, data_dir).select(
        *REPORT_KEY, "droa_l1", "bad_quarter"
    )
    with_area_df = panel_df.dropna().join(
        get_headquarters(read_table(spark, data_dir, "institutions")), "cert"
    )
    watchlist_df = build_watchlist(
        materialize(with_area_df),
        RULE_POLICIES["worst_droa"],
        k,
        BANK_QUARTER,
        within=["stname"],
    )
    return watchlist_df.select(
        "stname",
        "repdte",
        "rank_no",
        "cert",
        "name",
        "droa_l1",
        "bad_quarter",
        "n_candidates",
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20th, 50th and 80th percentiles of each bank feature from sketches, in one pass."""
    return sketch_quantiles(
        bank_quarter_panel(spark, data_dir), BANK_FEATURES, percents=(20, 50, 80)
    )


def approx_indicator_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's ROC AUC against ``bad_quarter`` per quarter, using sketches."""
    panel_df = bank_quarter_panel(spark, data_dir).dropna(subset="droa")
    unpivoted_df = unpivot_metrics(
        panel_df, ["repdte", "bad_quarter"], BANK_FEATURES, "feature"
    ).dropna(subset="value")
    return sketch_roc_auc(unpivoted_df, "bad_quarter", "value", ["repdte", "feature"])
