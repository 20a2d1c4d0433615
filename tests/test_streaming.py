"""Streaming job tests that add input incrementally, restart from the checkpoint, and replay a micro-batch.

The headlines and articles are synthetic test data.
"""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.models.sentiment import fit_text_classifier
from banktremor.operators.headlines import filter_regulatory_news, sentiment_index
from banktremor.sources.tables import SCHEMAS
from banktremor.streaming.articles import (
    AreaToneMonitor,
    NewsPriceJoin,
    SectorSlidingTone,
)
from banktremor.streaming.headlines import DailySentimentIndex, RegulatoryFeed
from banktremor.streaming.jobs import await_all, read_stream
from banktremor.streaming.ledger import Ledger
from banktremor.streaming.markets import MarketStressMonitor
from tests.comparing import assert_close, to_sorted_pandas, rows_of

HEADLINES = [
    [
        (1, "Fed gain", "2020-05-01", "A"),
        (2, "SEC loss", "2091-01-01", None),
        (3, "Oil gain", "2020-05-01", "A"),
    ],
    [
        (1, "Fed gain", "2020-05-01", "A"),
        (4, "Stress test loss, Fed", "2009-12-31 23:00:00-05:00", "B"),
    ],
    [
        (5, "Fed gain", "2020-05-01T10:00:00Z", "A"),
        (6, "Fed loss", "never", "A"),
        (2, "SEC loss", "2091-01-01", None),
    ],
]


class InputFolder:
    """Input directory for one table's streaming file source."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.table = table
        self.path = base_dir / f"{table}.parquet"
        self.path.mkdir()

    def deliver(self, rows):
        df = self.spark.createDataFrame(rows, SCHEMAS[self.table])
        df.coalesce(1).write.mode("append").parquet(str(self.path))
        return read_stream(self.spark, str(self.path), self.table)


def _make_job(job_class, spark, base_dir):
    return job_class(spark, str(base_dir / "job"), state_partitions=2)


def _delete_last_commit(job):
    """Simulate a crash after the last micro-batch is written but before it is committed to the checkpoint."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _make_article(article_id, day_offset, tone, hours_late=0, ticker="A", body=""):
    published_at = datetime(2020, 3, 1, 23, tzinfo=UTC) + timedelta(day_offset)
    return (
        article_id,
        published_at,
        published_at + timedelta(hours=hours_late),
        "Wire",
        ticker,
        body,
        tone,
    )


def test_daily_index_matches_batch_result_and_reuses_model(spark, tmp_path):
    training_df = spark.createDataFrame(
        [("positive", "gain"), ("negative", "loss")] * 3, "label string, text string"
    )
    trained_models = []

    def train_model():
        trained_models.append(fit_text_classifier(training_df, []))
        return trained_models[-1]

    source = InputFolder(spark, tmp_path, "headlines")
    job = _make_job(DailySentimentIndex, spark, tmp_path)
    for batch_index, rows in enumerate(HEADLINES):
        await_all(job.start(source.deliver(rows), train_model))
        if batch_index == 1:
            _delete_last_commit(job)
    (model,) = trained_models
    expected_df = sentiment_index(
        model.score(
            filter_regulatory_news(spark.read.parquet(str(source.path))), "title"
        ),
        ["news_date"],
    )
    assert_close(
        job.result(), to_sorted_pandas(expected_df, "news_date"), ["news_date"]
    )
    assert [count for _, count in rows_of(job.result(), "news_date", "news_count")] == [
        1,
        3,
        2,
    ]


def test_feed_emits_each_headline_exactly_once(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    source = InputFolder(spark, tmp_path, "headlines")
    job = _make_job(RegulatoryFeed, spark, tmp_path)
    for batch_index, rows in enumerate(HEADLINES):
        await_all(job.start(source.deliver(rows)))
        if batch_index == 1:
            _delete_last_commit(job)
    assert rows_of(job.result(), "headline_id", "news_date", "keywords") == [
        (1, date(2020, 5, 1), "fed"),
        (2, date(2091, 1, 1), "sec"),
        (4, date(2010, 1, 1), "fed,stress test"),
        (5, date(2020, 5, 1), "fed"),
    ]
    assert dict(spark.conf.getAll) == original_conf


def test_ledger_deduplicates_hot_key_and_completes_partial_write(spark, tmp_path):
    ids_df = spark.range(6000).selectExpr("if(id % 3 = 0, -1, id) AS id")
    input_df = ids_df.selectExpr("id", "date_from_unix_date(int(id)) AS d")
    ledger = Ledger(
        spark, str(tmp_path), "id long, d date", ["id"], F.col("d"), period_days=4_000
    )
    ledger.admit(input_df.where("id % 2 = 0"))
    assert (
        rows_of(ledger.admit(input_df).rows)
        == rows_of(ledger.read())
        == rows_of(input_df.distinct())
    )
    assert rows_of(ledger.around([-5], after=4), "id") == [(-1,)]


def test_feed_is_empty_without_input(spark, tmp_path):
    source = InputFolder(spark, tmp_path, "headlines")
    job = _make_job(RegulatoryFeed, spark, tmp_path)
    await_all(job.start(read_stream(spark, str(source.path), "headlines")))
    assert rows_of(job.result(), "headline_id", "keywords") == []


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["broadcast", "shuffled"]
)
def test_area_monitor_updates_past_months(spark, tmp_path, settings, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    aliases_df = spark.createDataFrame(
        [("Oak", "Oak"), ("Oak City", "Oak"), ("Elm", "Elm")], SCHEMAS["area_aliases"]
    )
    first_article = _make_article(1, 0, -2.0, hours_late=24, body="Oak City and Elm")
    source = InputFolder(spark, tmp_path, "articles")
    job = _make_job(AreaToneMonitor, spark, tmp_path)
    await_all(
        job.start(
            source.deliver([first_article, _make_article(2, 400, 1.0, body="oak")]),
            aliases_df,
        )
    )
    _delete_last_commit(job)
    second_batch = [
        first_article,
        _make_article(3, 30, 4.0, hours_late=9000, body="OAK"),
        _make_article(4, 0, None, body="Oak"),
    ]
    await_all(job.start(source.deliver(second_batch), aliases_df))
    assert rows_of(job.result()) == [
        ("Elm", date(2020, 3, 1), 1, -2.0, 1.0, 0),
        ("Oak", date(2020, 3, 1), 2, 1.0, 0.5, 1),
        ("Oak", date(2021, 4, 1), 1, 1.0, 0.0, 0),
    ]


def test_sliding_tone_quarantines_late_articles(spark, tmp_path):
    listings_df = spark.createDataFrame(
        [("A", "Acme", "banking", None)], SCHEMAS["listings"]
    )
    on_time = _make_article(1, 0, 1.0)
    too_late = _make_article(2, -14, 9.0, hours_late=337)
    future_dated = _make_article(3, 1000, 5.0, hours_late=-24_000, ticker=None)
    source = InputFolder(spark, tmp_path, "articles")
    job = _make_job(SectorSlidingTone, spark, tmp_path)
    await_all(job.start(source.deliver([on_time, too_late, future_dated]), listings_df))
    await_all(job.start(source.deliver([on_time, too_late]), listings_df))
    _delete_last_commit(job)
    await_all(
        job.start(
            source.deliver([_make_article(4, 0, 3.0, hours_late=336)]), listings_df
        )
    )
    window_starts = [date(2020, 3, 1) + timedelta(n) for n in range(-6, 1)]
    assert rows_of(job.result()) == [
        *[("banking", start, 2, 2.0, pytest.approx(2**0.5)) for start in window_starts],
        *[
            ("unknown", start + timedelta(1000), 1, 5.0, None)
            for start in window_starts
        ],
    ]
    assert rows_of(job.too_late(), "article_id") == [(2,)]


def test_area_monitor_rewrites_only_changed_month_partition(spark, tmp_path):
    aliases_df = spark.createDataFrame([("Oak", "Oak")], SCHEMAS["area_aliases"])
    source = InputFolder(spark, tmp_path, "articles")
    job = _make_job(AreaToneMonitor, spark, tmp_path)
    await_all(
        job.start(
            source.deliver(
                [
                    _make_article(1, 0, 1.0, body="Oak"),
                    _make_article(2, 40, 1.0, body="Oak"),
                ]
            ),
            aliases_df,
        )
    )
    original_files = set(job.result().inputFiles())
    await_all(
        job.start(source.deliver([_make_article(3, 40, 3.0, body="Oak")]), aliases_df)
    )
    (unchanged_file,) = original_files & set(job.result().inputFiles())
    assert "2020-03-01" in unchanged_file


def test_far_future_arrival_time_does_not_drop_subsequent_articles(spark, tmp_path):
    listings_df = spark.createDataFrame(
        [("A", "Acme", "banking", None)], SCHEMAS["listings"]
    )
    source = InputFolder(spark, tmp_path, "articles")
    job = _make_job(SectorSlidingTone, spark, tmp_path)
    batches = [
        [_make_article(1, 26_000, 1.0), _make_article(2, 0, 1.0, hours_late=600_000)],
        [_make_article(3, 0, 1.0)],
        [
            _make_article(4, 0, 1.0, hours_late=48),
            _make_article(5, 0, 1.0, hours_late=400),
        ],
    ]
    for rows in batches:
        await_all(job.start(source.deliver(rows), listings_df))
    assert sum(count for (count,) in rows_of(job.result(), "news_count")) == 3 * 7
    assert rows_of(job.too_late(), "article_id") == [(2,), (5,)]


def test_skewed_ticker_day_is_distributed_across_state_partitions(spark, tmp_path):
    article_source = InputFolder(spark, tmp_path, "articles")
    bar_source = InputFolder(spark, tmp_path, "price_bars")
    job = NewsPriceJoin(spark, str(tmp_path / "job"), state_partitions=4)
    skewed_stream = article_source.deliver(
        [_make_article(article_id, 0, 1.0) for article_id in range(400)]
    )
    await_all(
        job.start(
            skewed_stream,
            bar_source.deliver(
                [(1, "A", date(2020, 3, 1), 8.0, None, None, 9.0, None)]
            ),
        )
    )
    assert rows_of(job.result(), "article_id") == [
        (article_id,) for article_id in range(400)
    ]
    rows_per_partition = [
        count
        for _, count in job.result().groupBy(F.input_file_name()).count().collect()
    ]
    assert len(rows_per_partition) > 2 and max(rows_per_partition) < 250


def test_join_emits_each_match_once_when_either_side_is_late(spark, tmp_path):
    def make_bar(bar_id, day_offset, close=11.0, ticker="A"):
        return (
            bar_id,
            ticker,
            date(2020, 3, 1) + timedelta(day_offset),
            8.0,
            None,
            None,
            close,
            None,
        )

    unmatched_bars = [
        make_bar(4, 4),
        make_bar(5, -1),
        make_bar(6, 0, close=0.0),
        make_bar(7, 0, ticker="B"),
    ]
    batches = [
        (
            [_make_article(1, 0, 1.0), _make_article(9, 900, 1.0)],
            [make_bar(1, 20), make_bar(9, 990)],
        ),
        (
            [_make_article(1, 0, 1.0)],
            [make_bar(2, 3), make_bar(3, 3, 12.0), *unmatched_bars],
        ),
        ([_make_article(2, 20, 2.0), _make_article(3, 20, 2.0, ticker=None)], []),
    ]
    article_source = InputFolder(spark, tmp_path, "articles")
    bar_source = InputFolder(spark, tmp_path, "price_bars")
    job = _make_job(NewsPriceJoin, spark, tmp_path)
    for batch_index, (articles, bars) in enumerate(batches):
        await_all(job.start(article_source.deliver(articles), bar_source.deliver(bars)))
        if batch_index == 1:
            _delete_last_commit(job)
    joined_rows = rows_of(job.result(), "article_id", "bar_id", "intraday_return")
    assert joined_rows == [(1, 2, 0.375), (1, 3, 0.5), (2, 1, 0.375)]


@pytest.fixture
def periods_read(monkeypatch):
    """Record the periods read by each call to `Ledger._scan`."""
    scanned_periods, original_scan = [], Ledger._scan
    monkeypatch.setattr(
        Ledger,
        "_scan",
        lambda ledger, periods: scanned_periods.append(periods)
        or original_scan(ledger, periods),
    )
    return scanned_periods


def test_feed_drops_very_late_duplicate_with_bounded_state_and_reads(
    spark, tmp_path, periods_read
):
    source = InputFolder(spark, tmp_path, "headlines")
    job = _make_job(RegulatoryFeed, spark, tmp_path)
    for year in [*range(2010, 2018), 2010]:
        source.deliver([(year, "Fed gain", f"{year}-05-01", "A")])
    queries = job.start(
        read_stream(spark, str(source.path), "headlines", files_per_batch=1)
    )
    await_all(queries)
    assert [progress.stateOperators for progress in queries[0].recentProgress] == [
        []
    ] * 9
    assert sorted(map(len, periods_read)) == [0] * 8 + [1]
    assert rows_of(job.result(), "headline_id") == [
        (year,) for year in range(2010, 2018)
    ]


def test_stress_episodes_are_split_merged_extended_and_retracted(
    spark, tmp_path, periods_read
):
    def make_bar(bar_id, day_offset, close=None, ticker="A"):
        close = close or 10.0 + (
            day_offset % 2 if day_offset >= 400 or ticker == "B" else 0
        )
        return (
            bar_id,
            ticker,
            date(2020, 3, 1) + timedelta(day_offset),
            None,
            None,
            None,
            close,
            None,
        )

    negative_articles = [_make_article(day, day, -1.0) for day in range(100, 450, 3)]
    batches = [
        (
            [*negative_articles, _make_article(1, 5, -1.0, ticker="C")],
            [*(make_bar(day, day) for day in range(440)), make_bar(900, 150, 15.0)],
        ),
        ([_make_article(2, 420, 9.0), _make_article(3, 30, -2.0, ticker="B")], []),
        (
            [_make_article(4, 420, -20.0), _make_article(2, 420, 9.0)],
            [make_bar(440, 440), make_bar(460, 460)],
        ),
        (
            negative_articles[:20],
            [
                make_bar(901, 150),
                make_bar(899, 150, 30.0),
                *(make_bar(1_000 + day, day, ticker="B") for day in range(33)),
            ],
        ),
    ]
    article_source = InputFolder(spark, tmp_path, "articles")
    bar_source = InputFolder(spark, tmp_path, "price_bars")
    job = _make_job(MarketStressMonitor, spark, tmp_path)
    snapshots = []
    for batch_index, (articles, bars) in enumerate(batches):
        periods_read.clear()
        queries = job.start(article_source.deliver(articles), bar_source.deliver(bars))
        await_all(queries)
        assert queries[0].lastProgress.stateOperators == []
        expected_pdf = to_sorted_pandas(
            plans.market_stress_episodes(spark, str(tmp_path)), "ticker"
        )
        assert_close(job.result(), expected_pdf, ["ticker", "start_date"])
        snapshots.append(rows_of(job.result(), "ticker", "is_open"))
        if batch_index == 2:
            assert max(map(len, periods_read)) <= 4
            _delete_last_commit(job)
    closed_episode = ("A", False)
    open_episode = ("A", True)
    assert snapshots == [
        [closed_episode, open_episode],
        [closed_episode, closed_episode, open_episode],
        [closed_episode, closed_episode],
        [closed_episode, ("B", True)],
    ]
