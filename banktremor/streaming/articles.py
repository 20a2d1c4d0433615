"""Streaming jobs on the regional article feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from banktremor.functions.dates import delay_exceeds, utc_date
from banktremor.operators.headlines import with_sector
from banktremor.operators.joins import lookup
from banktremor.operators.markets import is_valid_price
from banktremor.operators.mentions import find_area_mentions, area_phrases
from banktremor.operators.tone import tone_aggregates, filter_valid_articles
from banktremor.sources.keyed_table import KeyedTable
from banktremor.sources.tables import SCHEMAS
from banktremor.streaming.jobs import StreamJob
from banktremor.streaming.ledger import IncomingBatch, Ledger
from banktremor.streaming.markets import ShareStreamJob
from banktremor.workspace import materialize

LATE_HOURS = 24
MAX_LATENESS_HOURS = 336
WINDOW_DAYS = 7
JOIN_WINDOW_DAYS = 3


@dataclass(frozen=True)
class AreaToneMonitor(StreamJob):
    """Maintains monthly news tone per area, recomputing past months when articles arrive late.

    An update rewrites one of the month's ``buckets``. The bucket count cannot change after the first run.
    """

    buckets: int = 1

    def start(self, articles: DataFrame, aliases: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job. One ledger deduplicates both articles and their mentions of an area."""
        derived_columns = {
            "month_start": F.trunc("news_date", "month"),
            "is_late": delay_exceeds("published_at", "received_at", LATE_HOURS),
        }
        schema = "article_id bigint, stname string, month_start date, tone double, is_late boolean"
        ledger = self.ledger(
            "mentions", schema, ["article_id", "stname"], F.col("month_start")
        )
        phrases = materialize(area_phrases(aliases))
        table = self._table()
        n_phrases = phrases.count()
        aggregates = *tone_aggregates("tone_mean", "tone_neg_share"), F.count_if(
            "is_late"
        ).alias("late_count")

        def process_batch(batch_df: DataFrame) -> None:
            mentions = find_area_mentions(
                batch_df, phrases, n_phrases, ["article_id", "tone", *derived_columns]
            )
            incoming = ledger.admit(mentions.drop("word_no"))
            monthly_tone = (
                ledger.around(incoming.days).groupBy(*table.key).agg(*aggregates)
            )
            table.upsert(
                monthly_tone.join(
                    incoming.rows.select(*table.key).distinct(), list(table.key)
                )
            )

        return [
            self.each_batch(
                filter_valid_articles(articles).withColumns(derived_columns),
                process_batch,
                "months",
            )
        ]

    def result(self) -> DataFrame:
        """Return the tone per area and month as of the last completed batch."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        schema = (
            "stname string, month_start date, news_count bigint, tone_mean double, tone_neg_share double, "
            "late_count bigint"
        )
        key = ["stname", "month_start"]
        return KeyedTable(
            self.spark,
            f"{self.folder}/months",
            schema,
            key,
            F.col("month_start"),
            buckets=self.buckets,
        )


class SectorSlidingTone(StreamJob):
    """Tracks sector tone over a 7-day sliding window, routing articles over two weeks late to a side output.

    Lateness is evaluated per row, so it does not depend on batch boundaries or order. No watermark is used,
    because a single misdated article could advance it past all other articles.
    """

    def start(self, articles: DataFrame, listings: DataFrame) -> list[StreamingQuery]:
        """Start or resume the two queries that write the window aggregates and the late-data side output."""
        news = filter_valid_articles(articles)
        too_late = delay_exceeds("published_at", "received_at", MAX_LATENESS_HOURS)
        schema = "article_id bigint, sector string, news_date date, tone double"
        table = self._table()
        ledger = self.ledger("timely", schema, ["article_id"], F.col("news_date"))
        starts = {
            "window_start": F.explode(
                F.sequence(F.date_sub("news_date", WINDOW_DAYS - 1), "news_date")
            )
        }

        def process_batch(batch_df: DataFrame) -> None:
            incoming = ledger.admit(with_sector(batch_df, listings))
            windowed_news = ledger.around(
                incoming.days, WINDOW_DAYS - 1, WINDOW_DAYS - 1
            ).withColumns(starts)
            windows = windowed_news.groupBy(*table.key).agg(
                *tone_aggregates("tone_mean", "tone_dispersion")
            )
            table.upsert(
                windows.join(
                    incoming.rows.withColumns(starts).select(*table.key).distinct(),
                    list(table.key),
                )
            )

        on_time_news = news.filter(~too_late).select(
            "article_id", "ticker", "news_date", "tone"
        )
        late_query = self.each_batch(
            news.filter(too_late), self._side_folder().admit, "too_late"
        )
        return [self.each_batch(on_time_news, process_batch, "windows"), late_query]

    def result(self) -> DataFrame:
        """Return all windows, including open ones, as of the last completed batch."""
        return self._table().read()

    def too_late(self) -> DataFrame:
        """Return the articles that exceeded the allowed lateness."""
        return self._side_folder().read()

    def _side_folder(self) -> Ledger:
        return self.ledger(
            "too_late", SCHEMAS["articles"], ["article_id"], utc_date("published_at")
        )

    def _table(self) -> KeyedTable:
        schema = "sector string, window_start date, news_count bigint, tone_mean double, tone_dispersion double"
        key = ["sector", "window_start"]
        return KeyedTable(
            self.spark,
            f"{self.folder}/windows",
            schema,
            key,
            F.trunc("window_start", "quarter"),
        )


class NewsPriceJoin(ShareStreamJob):
    """Joins bank news to price bars from the same day and the next three days, regardless of arrival order.

    Each article is exploded to one row per candidate date. The join key is then ticker and date, which avoids skew
    from heavily covered tickers. Each side of a batch joins only to nearby partitions of the other side's ledger.
    """

    def result(self) -> DataFrame:
        """Return all article-bar pairs matched so far."""
        return self._pairs().read()

    def _advance(self, news: IncomingBatch, bars: IncomingBatch) -> None:
        new_article_pairs = _join_news_to_bars(
            news.rows, self._bars().around(news.days, after=JOIN_WINDOW_DAYS)
        )
        new_bar_pairs = _join_news_to_bars(
            self._news().around(bars.days, before=JOIN_WINDOW_DAYS), bars.rows
        )
        self._pairs().admit(new_article_pairs.unionByName(new_bar_pairs))

    def _pairs(self) -> Ledger:
        schema = (
            "article_id bigint, bar_id bigint, ticker string, news_date date, trade_date date, tone double, "
            "intraday_return double"
        )
        return self.ledger(
            "pairs", schema, ["article_id", "bar_id"], F.col("trade_date")
        )


def _join_news_to_bars(news: DataFrame, bars: DataFrame) -> DataFrame:
    candidate_dates = F.explode(
        F.sequence("news_date", F.date_add("news_date", JOIN_WINDOW_DAYS))
    )
    intraday_return = (F.col("close_price") / F.col("open_price") - 1).alias(
        "intraday_return"
    )
    returns = bars.filter(is_valid_price("open_price")).select(
        "bar_id", "ticker", "trade_date", intraday_return
    )
    return lookup(
        news.withColumn("trade_date", candidate_dates),
        returns,
        ["ticker", "trade_date"],
        "inner",
    )
