"""CSV readers for bank fundamentals, labeled sentences and headlines.

Fields may contain line breaks, so by default each file is read by one task and large inputs should be split
across many files. Pass ``multiline=False`` for files without such fields so that Spark can split them.

Records may end in LF or CRLF, mixed within a file; line breaks inside quotes are preserved.
Records are never silently truncated: one with too many fields fails the job and is included in the error.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from banktremor import filesystem
from banktremor.errors import InputError
from banktremor.operators.cleaning import available_columns, quoted, require_columns
from banktremor.operators.fundamentals import REQUIRED_COLUMNS

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is part of the field.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark supports Windows-1252 only with a session-wide legacy flag. That encoding differs from
# ISO-8859-1 only in these bytes, so files are read as ISO-8859-1 and then transcoded.
_PRINTABLE_BYTES = bytes(
    code for code in range(0x80, 0xA0) if bytes([code]).decode("cp1252", "ignore")
)
AS_LATIN_1 = _PRINTABLE_BYTES.decode("latin-1")
AS_WINDOWS_1252 = _PRINTABLE_BYTES.decode("cp1252")

_FIRST_RECORD = re.compile(
    rb'\s*+(?:(?:"[^"]*+")++|[^",\r\n][^,\r\n]*+|,)++(?:\r\n|\r|\n)'
)
_HEADER_BYTES = 1 << 20
_RAW_RECORD = "_raw_record"


def _detect_line_separator(record: bytes) -> str:
    """Return CR if the record ends in a bare CR, otherwise LF, which also covers CRLF line endings."""
    return "\r" if record.endswith(b"\r") else "\n"


def _read_records(
    spark: SparkSession,
    files: list[str],
    columns: Sequence[str],
    multiline: bool,
    line_end: str,
    **options,
) -> DataFrame:
    """Read fields by position along with each raw record, handling both LF and CRLF line endings.

    Setting ``lineSep`` preserves line breaks inside quotes, but leaves the CR of a CRLF on an unquoted last field.
    Only the raw record distinguishes that from a quoted CR, and Spark exposes it only for records that do not
    match the schema. The schema therefore has one extra column to force that mismatch.
    """
    fields = [f"_{index}" for index in range(len(columns) + 1)]
    raw_record = F.col(_RAW_RECORD)
    schema = StructType(
        [StructField(name, StringType()) for name in (*fields, _RAW_RECORD)]
    )
    multiline_options = {"multiLine": True, "lineSep": line_end} if multiline else {}
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, **multiline_options, **options, columnPruning=False
    )
    df = reader.csv(files, columnNameOfCorruptRecord=_RAW_RECORD)

    n_commas = F.octet_length(raw_record) - F.octet_length(
        F.replace(raw_record, F.lit(","))
    )
    n_delimiters = F.length(
        F.regexp_replace(raw_record, '(?<![^,])(?:"[^"]*+")++|[^,]++', "")
    )
    last_index = F.when(raw_record.contains('"'), n_delimiters).otherwise(n_commas)
    message = f"A record has more than {len(columns)} fields; the first is %s and the whole is %s"
    error_expr = F.raise_error(
        F.format_string(
            message, fields[0], F.coalesce(raw_record, F.concat_ws(",", *fields))
        )
    )
    is_valid = F.when(
        raw_record.isNull()
        | ((n_commas >= len(columns)) & (last_index >= len(columns))),
        error_expr,
    ).otherwise(raw_record != "")

    def strip_trailing_cr(index: int) -> Column:
        value = F.col(fields[index])
        has_trailing_cr = (
            value.endswith("\r") & ~raw_record.endswith('\r"') & (last_index == index)
        )
        return F.when(
            has_trailing_cr, F.nullif(F.left(value, F.length(value) - 1), F.lit(""))
        ).otherwise(value)

    return df.filter(is_valid).select(
        *[strip_trailing_cr(index).alias(name) for index, name in enumerate(columns)],
        raw_record,
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    description: str,
    multiline: bool = True,
) -> DataFrame:
    """Read all columns as strings, using the lowercased header names.

    Each file is parsed with its own header and must contain ``required_columns``. Other missing columns are null.
    """
    filesystem.require_path_exists(spark, path, description)
    files_by_header, dfs = defaultdict(list), []
    for header, file in filesystem.read_file_headers(
        spark, path, _FIRST_RECORD, _HEADER_BYTES
    ):
        files_by_header[header].append(file)
    for header, files in files_by_header.items():
        if (
            not header
            and spark.read.text(files).filter(F.col("value").rlike(r"\S")).isEmpty()
        ):
            continue
        header_text = header.decode(errors="replace").strip()
        columns = next(csv.reader([header_text])) or [""]
        df = _read_records(
            spark,
            files,
            columns,
            multiline,
            _detect_line_separator(header),
            header=True,
        )
        if multiline and header.lstrip(b"\n").startswith(b"\r\n"):
            # Spark treats the CR of a blank first line as the header, so filter out the real header row.
            df = df.filter(F.btrim(_RAW_RECORD, F.lit(" \t")) != header_text)
        df = df.drop(_RAW_RECORD)
        dfs.append(df.toDF(*[name.strip().lower() or "unnamed" for name in columns]))
        require_columns(dfs[-1], required_columns, description)
    if not dfs:
        raise InputError(f"The files of {description} are empty")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _with_record_number(df: DataFrame, id_column: str) -> DataFrame:
    return (
        df.withColumn(id_column, F.col(id_column).try_cast("bigint"))
        if id_column in df.columns
        else df
    )


def read_fundamentals(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read bank fundamentals in the format of the raw ``fundamentals`` table, preserving unknown columns."""
    return _with_record_number(
        read_by_header(spark, path, REQUIRED_COLUMNS, "the bank figures", multiline),
        "row_id",
    )


def read_headlines(
    spark: SparkSession,
    path: str,
    also: Sequence[str] = ("headline_id", "stock"),
    multiline: bool = True,
) -> DataFrame:
    """Read ``title`` and ``date`` from a headline log, plus any columns in ``also`` that are present."""
    df = read_by_header(spark, path, ["title", "date"], "the headline log", multiline)
    return _with_record_number(
        df.select(*map(quoted, available_columns(df, also)), "title", "date"),
        "headline_id",
    )


def read_labeled_text(
    spark: SparkSession,
    path: str,
    encoding: str = "windows-1252",
    multiline: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read headerless ``label``/``text`` CSV. By default, ``line_end`` is detected from each file's first record."""
    filesystem.require_path_exists(spark, path, "the labelled sentences")
    needs_transcoding = encoding.lower() in ("windows-1252", "cp1252")
    files_by_line_sep = defaultdict(list)
    for record, file in filesystem.read_file_headers(
        spark, path, _FIRST_RECORD, _HEADER_BYTES
    ):
        files_by_line_sep[
            _detect_line_separator(line_end.encode() if line_end else record)
        ].append(file)
    options = {"encoding": "ISO-8859-1" if needs_transcoding else encoding}
    file_groups = files_by_line_sep.items() or [("\n", [path])]
    dfs = [
        _read_records(spark, files, ["label", "text"], multiline, line_sep, **options)
        for line_sep, files in file_groups
    ]
    df = reduce(DataFrame.union, dfs).drop(_RAW_RECORD)
    if not needs_transcoding:
        return df
    return df.select(
        *[
            F.translate(name, AS_LATIN_1, AS_WINDOWS_1252).alias(name)
            for name in df.columns
        ]
    )
