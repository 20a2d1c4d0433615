"""Cast, validate and deduplicate raw yearly bank totals into one row per area and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.functions.numbers import parse_number, parse_year
from banktremor.functions.strings import clean_name
from banktremor.operators.cleaning import (
    coerce_numeric,
    drop_null_rows,
    get_latest_rows,
    quoted,
    require_columns,
    with_column_evaluated_once,
)
from banktremor.operators.joins import lookup

KEY = ("stname", "year")
REQUIRED_COLUMNS = ("stname", "year", "asset", "netinc")
OPTIONAL_MEASURES = ("dep", "banks", "nim")

_PARSERS = {
    "stname": clean_name,
    "year": parse_year,
    "asset": parse_number,
    "netinc": parse_number,
}
_REJECT_REASONS = {
    "stname": "missing_stname",
    "year": "invalid_year",
    "asset": "invalid_asset",
    "netinc": "invalid_netinc",
}


def cast_fundamentals(raw: DataFrame) -> DataFrame:
    """Trim and cast the known columns, keeping all rows and unknown columns. Invalid values become null."""
    require_columns(raw, REQUIRED_COLUMNS, "the bank figures")
    for name, parse in _PARSERS.items():
        raw = with_column_evaluated_once(raw, name, parse(F.col(name)))
    return coerce_numeric(raw, OPTIONAL_MEASURES)


def clean_fundamentals(raw: DataFrame) -> DataFrame:
    """Return the latest valid record per area and year. A later invalid record never supersedes a valid one."""
    valid = drop_null_rows(cast_fundamentals(_ensure_row_id(raw)), REQUIRED_COLUMNS)
    value_columns = [quoted(name) for name in valid.columns if name not in KEY]
    return get_latest_rows(valid, KEY, ["row_id"]).select(*KEY, *value_columns)


def rejected_fundamentals(raw: DataFrame) -> DataFrame:
    """Return the records dropped by ``clean_fundamentals``, with their rejection reason and ``raw`` fields.

    ``kept_row_id`` identifies the record retained for the same area and year, if there is one.
    """
    raw = _ensure_row_id(raw)
    typed = cast_fundamentals(
        raw.withColumn("raw", F.struct(*map(quoted, raw.columns)))
    )
    validation_error = F.coalesce(
        *[F.when(F.isnull(name), reason) for name, reason in _REJECT_REASONS.items()]
    )
    duplicate_keys = (
        typed.groupBy(*KEY)
        .agg(
            F.max(F.when(validation_error.isNull(), F.col("row_id"))).alias(
                "kept_row_id"
            ),
            F.count("*").alias("n"),
        )
        .filter((F.col("n") > 1) & F.isnotnull("kept_row_id"))
        .drop("n")
    )
    reason = F.coalesce(
        validation_error, F.when(F.col("row_id") != F.col("kept_row_id"), "superseded")
    )
    return (
        lookup(typed, duplicate_keys, KEY)
        .select("row_id", *KEY, reason.alias("reason"), "kept_row_id", "raw")
        .filter(F.isnotnull("reason"))
    )


def _ensure_row_id(raw: DataFrame) -> DataFrame:
    """Add a content hash as ``row_id`` if the column is missing, so that deduplication is deterministic."""
    if "row_id" in raw.columns:
        return raw
    return raw.withColumn(
        "row_id", F.xxhash64(F.to_json(F.struct(*map(quoted, raw.columns))))
    )
