"""Command-line interface for LLM data jobs: ``python -m banktremor.llm JOB --tables FOLDER --out FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from banktremor.llm import queries
from banktremor.llm.arc import convert_arc_to_warc
from banktremor.llm.archives import read_archives
from banktremor.llm.coded_tables import write_encoded_vectors
from banktremor.llm.frames import settle
from banktremor.llm.migration import PRESERVED, audit_conversion
from banktremor.llm.search import quantize
from banktremor.llm.vector_codes import fit_product_quantizer
from banktremor.session import start_session
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "banktremor.llm",
        description="Prepare documents as language-model training data.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        command.set_defaults(action=_store, job=job)
        command.add_argument(
            "--tables",
            required=True,
            help="folder of the tables documents, labels and embeddings",
        )
        command.add_argument(
            "--out",
            required=True,
            help="folder in which the result is stored as <job>.parquet",
        )
        command.add_argument(
            "--overwrite", action="store_true", help="replace the result if it exists"
        )

    convert = subparsers.add_parser(
        "convert_archives",
        help="Turn ARC files into WARC files that hold a payload once.",
    )
    convert.set_defaults(action=_convert)
    convert.add_argument(
        "--archives", required=True, help="file, folder or glob of ARC files"
    )
    convert.add_argument("--out", required=True, help="new folder for the WARC files")
    convert.add_argument(
        "--min-revisit-bytes",
        type=int,
        default=0,
        help="store smaller payloads every time",
    )

    audit = subparsers.add_parser(
        "audit_archives",
        help="Confirm that WARC files hold every capture of the ARC files.",
    )
    audit.set_defaults(action=_audit)
    audit.add_argument(
        "--archives",
        required=True,
        help="the ARC files, by the path that they were converted from",
    )
    audit.add_argument(
        "--converted", required=True, help="file, folder or glob of the WARC files"
    )
    audit.add_argument(
        "--out",
        required=True,
        help="new folder for each capture's status and new place, as Parquet",
    )

    compress = subparsers.add_parser(
        "compress_vectors",
        help="Store the embeddings as packed codes and their codebooks.",
    )
    compress.set_defaults(action=_compress)
    compress.add_argument(
        "--tables", required=True, help="folder of the table embeddings"
    )
    compress.add_argument(
        "--out", required=True, help="new folder for the codes and the codebooks"
    )
    compress.add_argument(
        "--scale",
        type=float,
        default=4096,
        help="a component x is coded as floor(scale * x)",
    )
    compress.add_argument("--parts", type=int, default=8, help="codes per vector")
    compress.add_argument(
        "--entries", type=int, default=16, help="entries per codebook"
    )
    return parser


def _store(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs(spark, options.out, options.overwrite)
    outputs.require_writable(options.job.__name__)
    outputs.write_parquet(options.job(spark, options.tables), options.job.__name__)


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    archives_df = read_archives(spark, options.archives)
    records_df = convert_arc_to_warc(
        archives_df, options.out, min_revisit_bytes=options.min_revisit_bytes
    )
    records_df.groupBy("record_type", "truncated", "problem").count().show()


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    report_df = audit_conversion(
        read_archives(spark, options.archives), read_archives(spark, options.converted)
    )
    report_df.write.parquet(options.out)
    failures = (
        spark.read.parquet(options.out)
        .filter(F.col("status") != PRESERVED)
        .groupBy("status")
        .count()
        .collect()
    )
    if failures:
        raise SystemExit(
            f"See {options.out}: "
            + ", ".join(f"{count} {status}" for status, count in sorted(failures))
        )


def _compress(spark: SparkSession, options: argparse.Namespace) -> None:
    embeddings_df = read_table(spark, options.tables, "embeddings")
    vectors_df = settle(
        embeddings_df.withColumn(
            "vector", quantize(F.col("embedding"), options.scale)
        ).drop("embedding")
    )
    write_encoded_vectors(
        vectors_df,
        fit_product_quantizer(vectors_df, options.parts, options.entries),
        options.out,
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, starting a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    options.action(spark or start_session(), options)


if __name__ == "__main__":
    main()
