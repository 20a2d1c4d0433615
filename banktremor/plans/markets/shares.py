"""Bank share volatility and the explanatory and predictive power of news."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.functions.strings import has_text
from banktremor.models.out_of_time import ridge_forecasts
from banktremor.models.sentiment import SentimentModel
from banktremor.operators import markets
from banktremor.operators.banks import get_headquarters
from banktremor.operators.headlines import parse_headline_dates
from banktremor.operators.inference import signal_pairs, fit_trend_lines
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.operators.metrics import r_squared
from banktremor.operators.periods import NamedWindows, filter_period_range
from banktremor.operators.significance import (
    fit_driscoll_kraay,
    fit_newey_west,
    with_q_values,
    with_student_test,
)
from banktremor.operators.tone import daily_tone, smoothed_daily_tone, ticker_daily_tone
from banktremor.plans.news.headlines import regulatory_headlines
from banktremor.plans.news.sentiment import train_classifier
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from banktremor.workspace import run_concurrently, materialize, repartition_small_scan

MARKET_WINDOWS = {"crisis": (date(2020, 3, 1), date(2020, 4, 30)), "full": None}
TONE_SIGNALS = ("tone_mean", "tone_dispersion")
SHARE_METRICS = ("rolling_std", "true_range", "daily_return")
MARKET_FEATURES = ("rolling_std", "relative_volume")
VOLATILITY_FEATURE_SETS = {
    "forecast_market": MARKET_FEATURES,
    "forecast_with_news": (
        *MARKET_FEATURES,
        "news_count",
        "sent_mean",
        "sent_dispersion",
    ),
}

DateRange = tuple[date | str, date | str]


def market_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the daily share prices and derive return, rolling volatility and true range."""
    return markets.price_volatility(read_table(spark, data_dir, "price_bars"))


def _load_trading_days(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None,
    dates: DateRange | None,
) -> DataFrame:
    """Load daily price metrics, optionally filtered by ticker and date range.

    The ticker filter is pushed down to the scan. The date filter is not, as returns and volatility need earlier rows.
    """
    prices = market_volatility(spark, data_dir)
    prices = (
        prices
        if tickers is None
        else prices.filter(F.col("ticker").isin(list(tickers)))
    )
    return (
        prices if dates is None else filter_period_range(prices, *dates, "trade_date")
    )


def price_tone_overlay(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Build chart data with price, volatility and smoothed per-ticker news tone for the selected banks."""
    prices = _load_trading_days(spark, data_dir, tickers, dates).select(
        "ticker", "trade_date", "close_price", "rolling_std"
    )
    return markets.with_own_news(
        prices, ticker_daily_tone(read_table(spark, data_dir, "articles"))
    )


def dispersion_volatility_points(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    dates: DateRange | None = None,
    smoothing_days: int = 7,
) -> DataFrame:
    """Join daily national tone and tone dispersion to the selected banks' volatility metrics."""
    tone = smoothed_daily_tone(
        read_table(spark, data_dir, "articles"), [smoothing_days]
    )
    tone = tone.withColumnsRenamed(
        {"news_date": "trade_date", f"tone_{smoothing_days}d": "tone_smooth"}
    )
    return broadcast_join_by_period(
        _load_trading_days(spark, data_dir, tickers, dates).drop("volume"),
        tone,
        "trade_date",
        "inner",
    )


def market_stress_episodes(
    spark: SparkSession, data_dir: str, min_std: float = markets.STRESSED_STD
) -> DataFrame:
    """Find each ticker's runs of consecutive trading days with high volatility and negative weekly news tone."""
    return markets.stress_episodes(
        price_tone_overlay(spark, data_dir), markets.is_stressed(min_std)
    )


def _load_days_with_national_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    tone = daily_tone(read_table(spark, data_dir, "articles"))
    return markets.with_national_tone(market_volatility(spark, data_dir), tone)


def dispersion_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each bank's volatility and return on daily national tone and, separately, on tone dispersion."""
    regressions = fit_trend_lines(
        _load_days_with_national_tone(spark, data_dir),
        TONE_SIGNALS,
        SHARE_METRICS,
        by=["ticker"],
    )
    return regressions.withColumnsRenamed({"outcome": "metric", "n_pairs": "n_days"})


def volatility_trend_significance(
    spark: SparkSession, data_dir: str, lags: int = markets.VOLATILITY_ROWS - 1
) -> DataFrame:
    """Test the significance of the per-bank regressions in ``dispersion_volatility_fit``.

    Newey-West standard errors account for the overlapping rolling windows. The q-values correct for multiple
    comparisons across banks within each signal and metric.
    """
    daily_df = _load_days_with_national_tone(spark, data_dir)
    pairs = signal_pairs(
        daily_df, TONE_SIGNALS, SHARE_METRICS, ["ticker", "trade_date"]
    )
    family_cols = ["signal", "outcome"]
    tests = with_q_values(
        fit_newey_west(pairs, ["ticker", *family_cols], "trade_date", lags),
        family_cols,
        ["ticker"],
    )
    return tests.withColumnsRenamed({"outcome": "metric", "n_pairs": "n_days"})


def pooled_volatility_trend(
    spark: SparkSession, data_dir: str, lags: int = markets.VOLATILITY_ROWS - 1
) -> DataFrame:
    """Fit and test one regression per tone signal and price metric, pooled across all banks.

    Banks share the same news and market shocks, so many significant results in ``volatility_trend_significance`` may
    reflect one chance correlation. Driscoll-Kraay standard errors account for this and for overlapping rolling windows.
    """
    daily_df = _load_days_with_national_tone(spark, data_dir)
    pairs = signal_pairs(
        daily_df, TONE_SIGNALS, SHARE_METRICS, ["ticker", "trade_date"]
    )
    regressions = fit_driscoll_kraay(
        pairs, ["signal", "outcome"], "ticker", "trade_date", lags
    )
    tests = with_student_test(regressions, "slope", "std_error", "degrees")
    return tests.withColumnsRenamed(
        {"outcome": "metric", "n_units": "n_banks", "n_periods": "n_days"}
    )


def volatility_signal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare news with past volatility and volume as predictors of large price moves, by lead time and strength."""
    articles = read_table(spark, data_dir, "articles")
    prices = market_volatility(spark, data_dir)
    return markets.compare_warning_signals(
        prices, ticker_daily_tone(articles), daily_tone(articles)
    ).drop("intercept")


def area_market_stress_map(
    spark: SparkSession, data_dir: str, windows: NamedWindows = MARKET_WINDOWS
) -> DataFrame:
    """Average the return and volatility of listed banks by headquarters area, in a crisis window and overall."""
    performance = markets.window_performance(
        market_volatility(spark, data_dir), windows
    )
    headquarters = get_headquarters(read_table(spark, data_dir, "institutions"))
    return markets.area_market_stress(
        performance, read_table(spark, data_dir, "listings"), headquarters
    )


def headline_market_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly and strongly a bank's shares move after each regulatory headline about it."""
    news = regulatory_headlines(spark, data_dir).select(
        "headline_id", "stock", "news_date"
    )
    return markets.market_reactions(
        news.dropna().distinct(), market_volatility(spark, data_dir)
    )


def share_volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Forecast each share's volatility over its next five trading days, month by month, with and without news.

    Only headlines that fall in the week before a trading day of their stock are scored. The monthly R-squared
    of both forecasts is written to ``volatility_forecast_accuracy``.
    """
    daily_df, model = run_concurrently(
        spark,
        lambda: materialize(
            markets.volatility_outlook(market_volatility(spark, data_dir))
        ),
        lambda: model or train_classifier(spark, data_dir),
    )
    headlines = parse_headline_dates(
        repartition_small_scan(read_table(spark, data_dir, "headlines")).filter(
            has_text("title")
        )
    )
    news = markets.news_before_trading(
        headlines.select("headline_id", "title", "stock", "news_date").distinct(),
        daily_df,
    )
    month_cols = {
        "month_start": F.trunc("trade_date", "month"),
        "known_in": F.trunc("known_on", "month"),
    }
    features_df = materialize(
        markets.with_recent_sentiment(daily_df, model.score(news, "title")).withColumns(
            month_cols
        )
    )
    forecasts = ridge_forecasts(
        features_df, VOLATILITY_FEATURE_SETS, "realized_std", "month_start", "known_in"
    )

    r2_exprs = [
        r_squared(F.col("realized_std"), F.col(name)).alias(f"r2_{name}")
        for name in VOLATILITY_FEATURE_SETS
    ]
    accuracy = (
        forecasts.dropna(subset="realized_std")
        .groupBy("month_start")
        .agg(F.count("*").alias("n_rows"), *r2_exprs)
    )
    outputs = outputs or Outputs.scratch(spark, "volatility")
    outputs.write_csv(accuracy.orderBy("month_start"), "volatility_forecast_accuracy")
    feature_cols = VOLATILITY_FEATURE_SETS["forecast_with_news"]
    return forecasts.select(
        "ticker", "trade_date", *feature_cols, "realized_std", *VOLATILITY_FEATURE_SETS
    )
