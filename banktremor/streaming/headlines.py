"""Streaming jobs on the headline log."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from banktremor import filesystem
from banktremor.functions.keywords import keywords_found
from banktremor.models.sentiment import STORED_NAME, SentimentModel
from banktremor.operators.headlines import filter_regulatory_news, sentiment_index
from banktremor.sources.keyed_table import KeyedTable
from banktremor.sources.outputs import Outputs
from banktremor.streaming.jobs import StreamJob
from banktremor.streaming.ledger import Ledger


class DailySentimentIndex(StreamJob):
    """Maintains the daily sentiment index of regulatory news.

    No watermark is used: headlines that arrive years late still count toward their event date, and one dated far
    in the future must not cause others to be dropped. State is one row per day, so it is bounded by the date range.
    """

    def start(
        self, headlines: DataFrame, train_fn: Callable[[], SentimentModel]
    ) -> list[StreamingQuery]:
        """Start or resume the job. ``train_fn`` is called only on the first run; restarts reuse the saved model."""
        index = sentiment_index(
            self._model(train_fn).score(filter_regulatory_news(headlines), "title"),
            ["news_date"],
        )
        return [self.each_batch(index, self._table().upsert, "index")]

    def result(self) -> DataFrame:
        """Return the index as of the last completed batch."""
        return self._table().read()

    def _model(self, train_fn: Callable[[], SentimentModel]) -> SentimentModel:
        model_dir = f"{self.folder}/model"
        for attempt_id in filesystem.list_directory(self.spark, model_dir):
            if (
                outputs := Outputs(self.spark, f"{model_dir}/{attempt_id}")
            ).has_parquet(STORED_NAME):
                return SentimentModel.load(outputs)
        model = train_fn()
        model.save(Outputs(self.spark, f"{model_dir}/{uuid.uuid4().hex}"))
        return model

    def _table(self) -> KeyedTable:
        schema = (
            "news_date date, news_count bigint, sent_mean double, sent_neg_share double"
        )
        return KeyedTable(
            self.spark,
            f"{self.folder}/index",
            schema,
            ["news_date"],
            F.trunc("news_date", "quarter"),
        )


class RegulatoryFeed(StreamJob):
    """Delivers each regulatory headline exactly once, tagged with its keywords.

    The monitoring output also serves as the ledger, so duplicates are dropped however late they arrive.
    """

    def start(self, headlines: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job."""
        news = filter_regulatory_news(headlines).select(
            "headline_id", "title", "stock", "news_date"
        )
        return [
            self.each_batch(
                news.withColumn("keywords", keywords_found("title")),
                self._feed().admit,
                "feed",
            )
        ]

    def result(self) -> DataFrame:
        """Return all headlines delivered so far."""
        return self._feed().read()

    def _feed(self) -> Ledger:
        schema = "headline_id bigint, title string, stock string, news_date date, keywords string"
        return self.ledger("feed", schema, ["headline_id"], F.col("news_date"))
