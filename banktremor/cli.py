"""Command-line interface. Run with ``python -m banktremor <command>`` or through ``spark-submit``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from banktremor import plans
from banktremor.errors import InputError, MissingDataError, OutputExistsError
from banktremor.models.sentiment import SentimentModel
from banktremor.plans.news.sentiment import train_classifier
from banktremor.session import start_session
from banktremor.sources import ingest
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from banktremor.streaming.articles import (
    AreaToneMonitor,
    NewsPriceJoin,
    SectorSlidingTone,
)
from banktremor.streaming.headlines import DailySentimentIndex, RegulatoryFeed
from banktremor.streaming.jobs import StreamJob, await_all, read_stream
from banktremor.streaming.markets import MarketStressMonitor

STREAMING_JOBS = {
    "sentiment-index": DailySentimentIndex,
    "regulatory-feed": RegulatoryFeed,
    "area-tone": AreaToneMonitor,
    "sector-tone": SectorSlidingTone,
    "news-prices": NewsPriceJoin,
    "market-stress": MarketStressMonitor,
}


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "banktremor", description="Regional bank stress from news and bank figures."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the batch jobs")

    run = subparsers.add_parser("run", help="run batch jobs in the order given")
    run.set_defaults(action=_run)
    run.add_argument("jobs", nargs="+", choices=plans.__all__, metavar="JOB")
    run.add_argument("--tables", required=True, help="folder of the raw tables")
    run.add_argument(
        "--out",
        help="folder in which jobs store and find the panel, the model and the reports",
    )
    run.add_argument(
        "--overwrite",
        action="store_true",
        help="replace results that are already in --out",
    )
    run.add_argument(
        "--save",
        choices=["parquet", "csv"],
        help="store what each job returns under <out>/results",
    )
    run.add_argument(
        "--model",
        help="folder of a stored sentiment model, to use instead of training one",
    )
    run.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="job parameter",
    )

    load = subparsers.add_parser(
        "load", help="turn delivered CSV or GeoJSON files into a raw table"
    )
    load.set_defaults(action=_load)
    load.add_argument("table", choices=ingest.RAW_READERS)
    load.add_argument("path", help="file, folder or glob")
    load.add_argument("--tables", required=True, help="folder of the raw tables")
    load.add_argument(
        "--overwrite", action="store_true", help="replace the table if it exists"
    )
    load.add_argument(
        "--single-line",
        action="store_true",
        help="no record spans lines, so files may be split",
    )

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.set_defaults(action=_stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder whose subfolders, named as the tables, receive files",
    )
    stream.add_argument(
        "--tables", required=True, help="folder of the static raw tables"
    )
    stream.add_argument("--out", required=True, help="the job's own folder")
    stream.add_argument(
        "--interval", help='keep running at this interval, like "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--period-days",
        type=int,
        default=StreamJob.period_days,
        help="days per folder of a ledger",
    )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    jobs: list[Callable[..., DataFrame]] = [
        getattr(plans, name) for name in options.jobs
    ]
    kwargs = dict(options.set)
    if unknown := [
        name
        for name in kwargs
        if not any(name in inspect.signature(job).parameters for job in jobs)
    ]:
        raise InputError(f"None of the jobs has a parameter named {', '.join(unknown)}")
    if options.save and not options.out:
        raise InputError("--save needs --out")
    if options.out:
        kwargs["outputs"] = Outputs(spark, options.out, options.overwrite)
    if options.model:
        kwargs["model"] = SentimentModel.load(Outputs(spark, options.model))
    for job in jobs:
        job_params = inspect.signature(job).parameters
        result_df = job(
            spark,
            options.tables,
            **{name: value for name, value in kwargs.items() if name in job_params},
        )
        if options.save:
            outputs = Outputs(spark, f"{options.out}/results", options.overwrite)
            (outputs.write_csv if options.save == "csv" else outputs.write_parquet)(
                result_df, job.__name__
            )
        else:
            result_df.show()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Outputs(spark, options.tables, options.overwrite)
    ingest.load_raw_table(
        options.table, options.path, tables, multiline=not options.single_line
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    def read_inbox_stream(table: str) -> DataFrame:
        return read_stream(
            spark, f"{options.inbox}/{table}", table, options.files_per_batch
        )

    input_factories = {
        "headlines": lambda: read_inbox_stream("headlines"),
        "articles": lambda: read_inbox_stream("articles"),
        "bars": lambda: read_inbox_stream("price_bars"),
        "aliases": lambda: read_table(spark, options.tables, "area_aliases"),
        "listings": lambda: read_table(spark, options.tables, "listings"),
        "train": lambda: lambda: train_classifier(spark, options.tables),
    }
    job = STREAMING_JOBS[options.job](
        spark, options.out, options.interval, period_days=options.period_days
    )
    await_all(
        job.start(
            *[
                input_factories[name]()
                for name in inspect.signature(job.start).parameters
            ]
        )
    )
    job.result().show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, starting a Spark session if one is needed and not provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name in plans.__all__:
            print(f"{name}: {inspect.getdoc(getattr(plans, name)).splitlines()[0]}")
        return 0
    try:
        options.action(spark or start_session(), options)
    except (InputError, MissingDataError, OutputExistsError) as error:
        print(f"banktremor: {error}", file=sys.stderr)
        return 1
    return 0
