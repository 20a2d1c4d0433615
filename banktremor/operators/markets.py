"""Bank stock returns and volatility, and their relationship to news.

Cleaned bars have one row per ticker and day, so each ticker's window partition is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from banktremor.functions.numbers import is_finite
from banktremor.operators.cleaning import get_latest_rows
from banktremor.operators.inference import fit_trend_lines
from banktremor.operators.joins import broadcast_join_by_period, lookup
from banktremor.operators.periods import (
    NamedWindows,
    explode_named_windows,
    with_rolling_aggregates,
)
from banktremor.operators.tone import SMOOTHING_DAYS, tone_moving_average_specs

VOLATILITY_ROWS = 20
REACTION_DAYS = 7
FORECAST_ROWS = 5
NEWS_DAYS = 7
STRESSED_STD = 0.02
WARNING_SIGNALS = ("tone_7d", "tone_dispersion", "rolling_std", "relative_volume")


def _ticker_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def _relative_volume() -> Column:
    return F.try_divide(
        "volume",
        F.avg("volume").over(_ticker_window().rowsBetween(-VOLATILITY_ROWS, -1)),
    )


def is_valid_price(price_col: str) -> Column:
    """Return whether a price column is finite and positive."""
    return (F.col(price_col) > 0) & is_finite(F.col(price_col))


def price_volatility(bars: DataFrame, span: int = VOLATILITY_ROWS) -> DataFrame:
    """Compute return, rolling volatility and true range from the latest bar with a valid close per ticker and day."""
    daily_bars = get_latest_rows(
        bars.filter(is_valid_price("close_price")), ["ticker", "trade_date"], ["bar_id"]
    )
    prev_close = F.lag("close_price").over(_ticker_window())
    high = F.col("high_price")
    low = F.col("low_price")
    true_range = F.greatest(
        high - low, F.abs(high - prev_close), F.abs(low - prev_close)
    )
    returns = daily_bars.withColumns(
        {
            "daily_return": F.col("close_price") / prev_close - 1,
            "true_range": F.when(
                is_valid_price("high_price") & is_valid_price("low_price"), true_range
            ),
        }
    )
    return_std = F.stddev_samp("daily_return").over(
        _ticker_window().rowsBetween(1 - span, 0)
    )
    rolling_std = F.when(
        F.row_number().over(_ticker_window()) > span, return_std
    ).alias("rolling_std")
    return returns.select(
        "ticker",
        "trade_date",
        "close_price",
        "volume",
        "daily_return",
        rolling_std,
        "true_range",
    )


def with_own_news(
    prices: DataFrame, ticker_tone: DataFrame, spans: Sequence[int] = SMOOTHING_DAYS
) -> DataFrame:
    """Add moving averages of each ticker's news tone, and its article count over the longest span.

    Trading days and news days are unioned into one series, so weekend news is included without a range join.
    """
    series = prices.withColumn("_traded", F.lit(True)).unionByName(
        ticker_tone.withColumnRenamed("news_date", "trade_date"),
        allowMissingColumns=True,
    )
    count_col = f"news_{max(spans)}d"
    aggregates = {
        **tone_moving_average_specs(spans),
        count_col: (F.sum("news_count"), max(spans)),
    }
    smoothed = with_rolling_aggregates(series, "trade_date", aggregates, by=["ticker"])
    return (
        smoothed.filter("_traded")
        .select(*prices.columns, *aggregates)
        .fillna({count_col: 0})
    )


def is_stressed(std_threshold: float = STRESSED_STD) -> Column:
    """Return whether ``rolling_std`` exceeds the threshold and ``tone_7d`` is negative; false if either is null."""
    return F.coalesce(
        (F.col("rolling_std") > std_threshold) & (F.col("tone_7d") < 0), F.lit(False)
    )


def stress_episodes(daily_df: DataFrame, stressed: Column) -> DataFrame:
    """Group each ticker's consecutive stressed trading days into episodes, ignoring calendar gaps.

    ``is_open`` is true if the episode includes the ticker's last known trading day.
    """
    run_cols = {
        "_run": F.count_if(~stressed).over(_ticker_window()),
        "_next": F.lead("trade_date").over(_ticker_window()),
    }
    return (
        daily_df.withColumns(run_cols)
        .filter(stressed)
        .groupBy("ticker", "_run")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.max("rolling_std").alias("peak_std"),
            F.min("tone_7d").alias("worst_tone"),
            F.bool_or(F.isnull("_next")).alias("is_open"),
        )
        .drop("_run")
    )


def with_national_tone(prices: DataFrame, daily_tone: DataFrame) -> DataFrame:
    """Add the national ``tone_mean`` and ``tone_dispersion`` for each trading day."""
    national_tone = daily_tone.select(
        F.col("news_date").alias("trade_date"), "tone_mean", "tone_dispersion"
    )
    return broadcast_join_by_period(prices, national_tone, "trade_date")


def compare_warning_signals(
    prices: DataFrame,
    ticker_tone: DataFrame,
    daily_tone: DataFrame,
    horizons: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Regress the absolute return ``horizon`` rows ahead on each news or market signal, pooling all tickers."""
    outcomes = {horizon: f"move_{horizon}" for horizon in horizons}
    future_abs_returns = {
        name: F.abs(F.lead("daily_return", horizon).over(_ticker_window()))
        for horizon, name in outcomes.items()
    }
    daily_df = prices.withColumns(
        {"relative_volume": _relative_volume(), **future_abs_returns}
    )
    daily_df = with_national_tone(
        with_own_news(daily_df, ticker_tone, spans=[7]), daily_tone
    )
    return fit_trend_lines(daily_df, WARNING_SIGNALS, outcomes).withColumnRenamed(
        "outcome", "horizon"
    )


def window_performance(prices: DataFrame, windows: NamedWindows) -> DataFrame:
    """Compute ``total_return`` and ``volatility`` for each ticker and window with at least two trading days."""
    price_ratio = F.max_by("close_price", "trade_date") / F.min_by(
        "close_price", "trade_date"
    )
    return (
        explode_named_windows(prices, windows, "trade_date")
        .groupBy("ticker", "window_name")
        .agg(
            F.count("*").alias("n_days"),
            (price_ratio - 1).alias("total_return"),
            F.stddev_samp("daily_return").alias("volatility"),
        )
        .filter(F.col("n_days") >= 2)
    )


def area_market_stress(
    performance: DataFrame, listings: DataFrame, headquarters: DataFrame
) -> DataFrame:
    """Average ``window_performance`` over the listed banks headquartered in each area."""
    banks = performance.join(listings.select("ticker", "cert").dropna(), "ticker")
    return (
        lookup(banks, headquarters.select("cert", "stname"), ["cert"], "inner")
        .groupBy("stname", "window_name")
        .agg(
            F.count("*").alias("n_tickers"),
            F.avg("total_return").alias("avg_return"),
            F.avg("volatility").alias("avg_volatility"),
            F.min("total_return").alias("worst_return"),
        )
    )


def market_reactions(
    news: DataFrame, prices: DataFrame, within_days: int = REACTION_DAYS
) -> DataFrame:
    """Join each news item to its stock's next trading day, if that is at most ``within_days`` days later.

    Each trading day is exploded into the news dates for which it is the next trading day, which allows an equi-join
    with at most one match per item.
    """
    window = _ticker_window()
    first_news_date = F.greatest(
        F.lag("trade_date").over(window), F.date_sub("trade_date", within_days)
    )
    reactions = prices.select(
        F.col("ticker").alias("stock"),
        F.sequence(first_news_date, F.date_sub("trade_date", 1)).alias("news_date"),
        F.col("trade_date").alias("reaction_date"),
        F.col("daily_return").alias("return_1"),
        (
            F.lead("close_price", 4).over(window) / F.lag("close_price").over(window)
            - 1
        ).alias("return_5"),
        "true_range",
        F.lag("rolling_std").over(window).alias("std_before"),
    )
    return lookup(
        news,
        reactions.withColumn("news_date", F.explode("news_date")),
        ["stock", "news_date"],
        "inner",
    )


def volatility_outlook(prices: DataFrame, horizon: int = FORECAST_ROWS) -> DataFrame:
    """Return market features with the ``realized_std`` of the next ``horizon`` rows and its ``known_on`` date.

    Rows missing either feature are dropped.
    """
    known_on = F.lead("trade_date", horizon).over(_ticker_window())
    realized_std = F.stddev_samp("daily_return").over(
        _ticker_window().rowsBetween(1, horizon)
    )
    return prices.select(
        "ticker",
        "trade_date",
        "rolling_std",
        _relative_volume().alias("relative_volume"),
        F.when(known_on.isNotNull(), realized_std).alias("realized_std"),
        known_on.alias("known_on"),
    ).dropna(subset=["rolling_std", "relative_volume"])


def news_before_trading(
    news: DataFrame, daily_df: DataFrame, span: int = NEWS_DAYS
) -> DataFrame:
    """Keep news in the ``span``-day window ending on any of its stock's trading days, and add those ``trade_dates``."""
    news_dates = F.explode(
        F.sequence(F.date_sub("trade_date", span - 1), "trade_date")
    ).alias("news_date")
    grouped = daily_df.select(
        F.col("ticker").alias("stock"), news_dates, "trade_date"
    ).groupBy("stock", "news_date")
    return lookup(
        news,
        grouped.agg(F.collect_list("trade_date").alias("trade_dates")),
        ["stock", "news_date"],
        "inner",
    )


def with_recent_sentiment(daily_df: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Add sentiment count, mean and standard deviation from scored ``news_before_trading`` rows; 0 if undefined."""
    aggregates = {
        "news_count": F.count("*"),
        "sent_mean": F.avg("sent_score"),
        "sent_dispersion": F.stddev_samp("sent_score"),
    }
    join_keys = ["ticker", "trade_date"]
    daily_scores = scored_news.select(
        "stock", F.explode("trade_dates"), "sent_score"
    ).toDF(*join_keys, "sent_score")
    sentiment = daily_scores.groupBy(*join_keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return daily_df.join(sentiment, join_keys, "left").fillna(0, list(aggregates))
