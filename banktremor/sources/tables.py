"""Schemas and readers for the raw input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from banktremor import filesystem
from banktremor.functions.geometry import GEOMETRY_TYPE

# ``fundamentals`` is omitted: it has no fixed schema, and unknown columns pass through to the panel.
SCHEMAS = {
    "area_aliases": "phrase string, stname string",
    "articles": (
        "article_id bigint, published_at timestamp, received_at timestamp, publisher string, "
        "ticker string, body string, tone double"
    ),
    "boundaries": f"geoid bigint, name string, stusps string, division string, geometry {GEOMETRY_TYPE}",
    "failures": (
        "fin bigint, cert bigint, name string, pstalp string, faildate string, failyr string, "
        "restype string, qbfasset bigint, cost bigint"
    ),
    "filings": (
        "filing_id bigint, cert bigint, repdte date, filed_at timestamp, asset bigint, netinc bigint, "
        "dep bigint, nim bigint"
    ),
    "headlines": "headline_id bigint, title string, date string, stock string",
    "institutions": "cert bigint, name string, city string, stname string, bkclass string",
    "labeled_sentences": "sentence_id bigint, label string, text string",
    "listings": "ticker string, company string, sector string, cert bigint",
    "price_bars": (
        "bar_id bigint, ticker string, trade_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint"
    ),
    "stop_words": "word string",
}


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the raw table exists in ``data_dir``."""
    return filesystem.exists(spark, _table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, raising a descriptive error if it is missing."""
    filesystem.require_path_exists(
        spark, _table_path(data_dir, name), f"the table '{name}'"
    )
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(_table_path(data_dir, name))
