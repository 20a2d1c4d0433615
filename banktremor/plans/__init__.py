"""Batch jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame."""

from banktremor.plans.banks.examinations import (
    examination_budget_frontier,
    examination_budget_plan,
)
from banktremor.plans.banks.filings import (
    approx_feature_quantiles,
    approx_indicator_auc,
    area_rollup_from_filings,
    bank_failure_backtest,
    bank_quarter_panel,
    bank_stress_scores,
    bank_watchlist_by_area,
    deposit_concentration,
    filings_reconciliation,
    filings_upsert,
)
from banktremor.plans.banks.quarterly import area_quarter_stress_build
from banktremor.plans.forecast.shocks import (
    area_tone_shifts,
    news_shock_alarms,
    news_shock_effects,
    news_shock_event_window,
)
from banktremor.plans.forecast.signals import (
    bad_year_gain_by_horizon,
    failure_event_window,
    forecast_feature_table,
    lead_lag_signal_strength,
    nested_model_gain,
    news_coefficient_tests,
)
from banktremor.plans.forecast.significance import (
    news_gain_joint_tests,
    news_gain_significance,
    refitted_news_gain,
)
from banktremor.plans.forecast.watchlists import (
    bandit_watchlists,
    out_of_time_watchlists,
    watchlist_gain_significance,
)
from banktremor.plans.fundamentals.baselines import (
    base_rate_probability_metrics,
    indicator_auc,
    naive_severity_r2,
    rule_capture_at_k,
    rule_watchlists,
)
from banktremor.plans.fundamentals.dynamics import feature_drift, return_recovery_curve
from banktremor.plans.fundamentals.panel import (
    calendar_strict_panel,
    fundamentals_clean,
    fundamentals_rejects,
    labeled_panel,
    lead_labels,
    point_in_time_labels,
)
from banktremor.plans.fundamentals.storage import (
    panel_new_year_merge,
    panel_publish_and_reload,
)
from banktremor.plans.geography.concentration import (
    area_mean_tests,
    bad_year_clusters,
    bad_year_scan,
    division_mean_comparison,
    global_moran_by_year,
    group_difference_significance,
    local_moran_hot_spots,
    local_moran_significance,
    nearest_neighbor_moran,
    neighbor_stress_spillover,
)
from banktremor.plans.geography.maps import (
    area_adjacency,
    area_centroids,
    area_nearest_neighbors,
    bad_year_share_map,
    boundary_projection,
    crisis_window_stress_map,
)
from banktremor.plans.markets.shares import (
    area_market_stress_map,
    dispersion_volatility_fit,
    dispersion_volatility_points,
    headline_market_reaction,
    market_stress_episodes,
    market_volatility,
    pooled_volatility_trend,
    price_tone_overlay,
    share_volatility_forecast,
    volatility_signal_comparison,
    volatility_trend_significance,
)
from banktremor.plans.news.articles import (
    area_tone_index,
    article_area_tags,
    daily_tone_smoothing,
    sector_tone_matrix,
)
from banktremor.plans.news.headlines import (
    approx_news_attention,
    keyword_match_profile,
    regulatory_headlines,
)
from banktremor.plans.news.sentiment import (
    headline_sentiment_scores,
    news_sentiment_index,
    sector_sentiment_heatmap,
    sentiment_model_training,
    sentiment_model_validation,
    stock_quarter_sentiment_index,
)
from banktremor.plans.news.text import (
    headline_tfidf,
    sentence_terms,
    sentence_tfidf,
    term_vocabulary,
)
from banktremor.plans.stress.build import (
    bad_year_probability,
    ordered_panel_export,
    severity_regression,
    stress_panel_build,
)
from banktremor.plans.stress.dashboard import (
    area_time_path,
    dashboard_year_controls,
    ranked_stress_table,
    sentiment_index_trend,
    sentiment_outcome_points,
    stress_map_values,
)
from banktremor.plans.stress.evaluation import (
    feature_statistics,
    holdout_evaluation,
    holdout_split,
    prepared_features,
    walk_forward_evaluation,
)
from banktremor.plans.stress.monitoring import (
    asset_weighted_stress,
    monitoring_policy_comparison,
    stress_watchlist,
)
from banktremor.plans.stress.reports import (
    early_positive_areas,
    most_hurt_areas,
    sentiment_sensitivity_report,
    stress_summary_report,
)

__all__ = [
    "approx_feature_quantiles",
    "approx_indicator_auc",
    "approx_news_attention",
    "area_adjacency",
    "area_centroids",
    "area_market_stress_map",
    "area_mean_tests",
    "area_nearest_neighbors",
    "area_quarter_stress_build",
    "area_rollup_from_filings",
    "area_time_path",
    "area_tone_index",
    "area_tone_shifts",
    "article_area_tags",
    "asset_weighted_stress",
    "bad_year_clusters",
    "bad_year_gain_by_horizon",
    "bad_year_probability",
    "bad_year_scan",
    "bad_year_share_map",
    "bandit_watchlists",
    "bank_failure_backtest",
    "bank_quarter_panel",
    "bank_stress_scores",
    "bank_watchlist_by_area",
    "base_rate_probability_metrics",
    "boundary_projection",
    "calendar_strict_panel",
    "crisis_window_stress_map",
    "daily_tone_smoothing",
    "dashboard_year_controls",
    "deposit_concentration",
    "dispersion_volatility_fit",
    "dispersion_volatility_points",
    "division_mean_comparison",
    "early_positive_areas",
    "examination_budget_frontier",
    "examination_budget_plan",
    "failure_event_window",
    "feature_drift",
    "feature_statistics",
    "filings_reconciliation",
    "filings_upsert",
    "forecast_feature_table",
    "fundamentals_clean",
    "fundamentals_rejects",
    "global_moran_by_year",
    "group_difference_significance",
    "headline_market_reaction",
    "headline_sentiment_scores",
    "headline_tfidf",
    "holdout_evaluation",
    "holdout_split",
    "indicator_auc",
    "keyword_match_profile",
    "labeled_panel",
    "lead_labels",
    "lead_lag_signal_strength",
    "local_moran_hot_spots",
    "local_moran_significance",
    "market_stress_episodes",
    "market_volatility",
    "monitoring_policy_comparison",
    "most_hurt_areas",
    "naive_severity_r2",
    "nearest_neighbor_moran",
    "neighbor_stress_spillover",
    "nested_model_gain",
    "news_coefficient_tests",
    "news_gain_joint_tests",
    "news_gain_significance",
    "news_sentiment_index",
    "news_shock_alarms",
    "news_shock_effects",
    "news_shock_event_window",
    "ordered_panel_export",
    "out_of_time_watchlists",
    "panel_new_year_merge",
    "panel_publish_and_reload",
    "point_in_time_labels",
    "pooled_volatility_trend",
    "prepared_features",
    "price_tone_overlay",
    "ranked_stress_table",
    "refitted_news_gain",
    "regulatory_headlines",
    "return_recovery_curve",
    "rule_capture_at_k",
    "rule_watchlists",
    "sector_sentiment_heatmap",
    "sector_tone_matrix",
    "sentence_terms",
    "sentence_tfidf",
    "sentiment_index_trend",
    "sentiment_model_training",
    "sentiment_model_validation",
    "sentiment_outcome_points",
    "sentiment_sensitivity_report",
    "severity_regression",
    "share_volatility_forecast",
    "stock_quarter_sentiment_index",
    "stress_map_values",
    "stress_panel_build",
    "stress_summary_report",
    "stress_watchlist",
    "term_vocabulary",
    "volatility_signal_comparison",
    "volatility_trend_significance",
    "walk_forward_evaluation",
    "watchlist_gain_significance",
]
