"""Streaming stress monitor for bank stocks, based on price bars and articles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from banktremor.operators import markets
from banktremor.operators.joins import lookup
from banktremor.operators.tone import tone_aggregates, filter_valid_articles
from banktremor.sources.keyed_table import KeyedTable
from banktremor.sources.tables import SCHEMAS
from banktremor.streaming.jobs import StreamJob
from banktremor.streaming.ledger import IncomingBatch, Ledger
from banktremor.workspace import run_concurrently, materialize

_EPISODE = "start_date: date, end_date: date, n_days: bigint, peak_std: double, worst_tone: double, is_open: boolean"
_SHARE = (
    f"ticker string, first_day date, episodes array<struct<{_EPISODE}>>, "
    "restarts array<struct<calm_on: date, read_from: date>>"
)


class ShareStreamJob(StreamJob):
    """Base class for two-stream jobs. Its ledgers store valid articles with a ticker and bars with a valid close."""

    def start(self, articles: DataFrame, bars: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job. A single query reads both streams so that batches run sequentially."""
        news = (
            filter_valid_articles(articles)
            .select("article_id", "ticker", "news_date", "tone")
            .dropna()
        )
        prices = bars.filter(markets.is_valid_price("close_price")).dropna(
            subset=["bar_id", "ticker", "trade_date"]
        )

        def process_batch(batch_df: DataFrame) -> None:
            incoming_batches = run_concurrently(
                self.spark,
                lambda: self._news().admit(
                    batch_df.dropna(subset="article_id").select(*news.columns)
                ),
                lambda: self._bars().admit(
                    batch_df.dropna(subset="bar_id").select(*prices.columns)
                ),
            )
            self._advance(*incoming_batches)

        return [
            self.each_batch(
                news.unionByName(prices, allowMissingColumns=True),
                process_batch,
                "shares",
            )
        ]

    def _advance(self, news: IncomingBatch, bars: IncomingBatch) -> None:
        """Update the result with rows already written to the ledgers. Implementations must be idempotent."""
        raise NotImplementedError

    def _news(self) -> Ledger:
        schema = "article_id bigint, ticker string, news_date date, tone double"
        return self.ledger("news", schema, ["article_id"], F.col("news_date"))

    def _bars(self) -> Ledger:
        return self.ledger(
            "bars", SCHEMAS["price_bars"], ["bar_id"], F.col("trade_date")
        )


@dataclass(frozen=True)
class MarketStressMonitor(ShareStreamJob):
    """Maintains each ticker's episodes of high volatility and negative news, handling arbitrarily late corrections.

    A ticker's episodes are stored in one row, so an upsert replaces them together and leaves none stale. The row also
    holds a restart point per month: the last non-stressed day and the earliest bar date needed to resume from it.
    No episode spans a non-stressed day, so a batch recomputes a ticker only from the last restart point before its
    earliest change. The number of ticker ``buckets`` and ``least_std`` cannot change after the first run.
    """

    buckets: int = 1
    least_std: float = markets.STRESSED_STD

    def result(self) -> DataFrame:
        """Return all episodes as of the last completed batch."""
        return self._table().read().select("ticker", F.inline("episodes"))

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/episodes",
            _SHARE,
            ["ticker"],
            F.lit(0),
            buckets=self.buckets,
        )

    def _advance(self, news: IncomingBatch, bars: IncomingBatch) -> None:
        ticker_state = materialize(self._rewound(news, bars))
        if (
            start_day := ticker_state.select(F.min(F.unix_date("read_from"))).first()[0]
        ) is None:
            return
        days = materialize(self._days_after(ticker_state, start_day))
        stressed = markets.is_stressed(self.least_std)
        episodes = markets.stress_episodes(days, stressed)
        episodes = episodes.select(
            "ticker", F.struct(*episodes.columns[1:]).alias("episodes")
        )
        restart = F.max(
            F.struct(F.col("trade_date").alias("calm_on"), "read_from")
        ).alias("restarts")
        restarts = (
            days.filter(~stressed)
            .groupBy("ticker", F.trunc("trade_date", "month").alias("month"))
            .agg(restart)
        )

        array_columns = ("episodes", "restarts")
        updates = episodes.unionByName(restarts, allowMissingColumns=True).groupBy(
            "ticker"
        )
        updates = updates.agg(
            *[F.collect_list(name).alias(f"new_{name}") for name in array_columns]
        )
        merged_arrays = [
            F.flatten(F.array_compact(F.array(name, f"new_{name}"))).alias(name)
            for name in array_columns
        ]
        self._table().upsert(
            ticker_state.join(updates, "ticker", "left").select(
                "ticker", "first_day", *merged_arrays
            )
        )

    def _rewound(self, news: IncomingBatch, bars: IncomingBatch) -> DataFrame:
        """Return the state of changed tickers with bars, rolled back to the last restart before the change, if any."""
        changes = news.rows.unionByName(bars.rows, allowMissingColumns=True).groupBy(
            "ticker"
        )
        changes = changes.agg(
            F.min("trade_date").alias("first_bar"),
            F.min("news_date").alias("first_news"),
        )
        restarts = F.filter(
            "restarts",
            lambda restart: restart["calm_on"] < F.least("first_bar", "first_news"),
        )
        last_restart = F.array_max(restarts)
        first_day = F.least("first_day", "first_bar")
        return (
            changes.join(self._table().read(), "ticker", "left")
            .filter(first_day.isNotNull())
            .select(
                "ticker",
                first_day.alias("first_day"),
                F.filter(
                    "episodes",
                    lambda episode: episode["end_date"] < last_restart["calm_on"],
                ).alias("episodes"),
                restarts.alias("restarts"),
                last_restart["calm_on"].alias("calm_on"),
                F.coalesce(last_restart["read_from"], first_day).alias("read_from"),
            )
        )

    def _days_after(self, ticker_state: DataFrame, start_day: int) -> DataFrame:
        """Return each ticker's trading days after its restart point, with each day's volatility lookback date."""
        bounds = ticker_state.select("ticker", "calm_on", "read_from")
        day = F.col("trade_date")
        bars = lookup(
            self._bars().since(start_day), bounds, ["ticker"], "inner"
        ).filter(day >= F.col("read_from"))
        lookback_date = F.lag(day, markets.VOLATILITY_ROWS).over(
            Window.partitionBy("ticker").orderBy(day)
        )
        prices = markets.price_volatility(bars).select(
            "ticker", day, "rolling_std", lookback_date.alias("read_from")
        )
        affected = prices.join(bounds.drop("read_from"), "ticker").filter(
            F.isnull("calm_on") | (day > F.col("calm_on"))
        )
        news = (
            self._news()
            .since(start_day - markets.NEWS_DAYS)
            .groupBy("ticker", "news_date")
        )
        daily_tone = news.agg(*tone_aggregates("tone_mean")).join(
            bounds.select("ticker"), "ticker"
        )
        return markets.with_own_news(affected, daily_tone, [markets.NEWS_DAYS])
