"""Read area boundaries from GeoJSON."""

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor import filesystem
from banktremor.functions.geometry import GEOMETRY_TYPE
from banktremor.functions.strings import trimmed

SNIFF_BYTES = 64 << 10

# The nesting depth of coordinates depends on the geometry type, so they are first read as a string.
_FEATURE_SCHEMA = (
    "properties struct<GEOID: string, NAME: string, STUSPS: string, DIVISION: string>, "
    "geometry struct<type: string, coordinates: string>"
)
_FIRST_LINE = re.compile(rb"\s*+[^\r\n]++[\r\n]")


def _is_complete_json(line: bytes) -> bool:
    try:
        json.loads(line)
    except ValueError:
        return False
    return True


def _read_json_documents(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read one ``value`` per line from JSON Lines files, and one per file from multiline JSON files.

    The format is detected from the first line. If it is too long, executors check all lines and return only paths.
    """
    if not multiline:
        return spark.read.text(path)
    jsonl_files = []
    multiline_files = []
    unclassified_files = []
    for line, file in filesystem.read_file_headers(
        spark, path, _FIRST_LINE, SNIFF_BYTES
    ):
        (
            unclassified_files
            if not line
            else jsonl_files if _is_complete_json(line) else multiline_files
        ).append(file)
    if unclassified_files:
        fragments = spark.read.text(unclassified_files).filter(
            F.json_array_length(_as_json_array(F.col("value"))).isNull()
        )
        path_rows = fragments.select("_metadata.file_path").distinct().collect()
        multiline_paths = {
            filesystem.to_literal_path(spark, uri) for (uri,) in path_rows
        }
        for file in unclassified_files:
            (multiline_files if file in multiline_paths else jsonl_files).append(file)
    return spark.read.text(jsonl_files).union(
        spark.read.text(multiline_files, wholetext=True)
    )


def _as_json_array(value: Column) -> Column:
    text = trimmed(F.regexp_replace(value, "\\A\N{BYTE ORDER MARK}", ""))
    return F.when(text.startswith("["), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )


def read_boundaries(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read GeoJSON as the ``boundaries`` table, with MultiPolygon geometries and the original type in ``source_type``.

    A file contains either one Feature or FeatureCollection per line, which lets Spark split it, or, if
    ``multiline`` is set, one spanning the whole file. The format is detected per file. Malformed JSON fails the
    job, as does trailing content after the first object, because each document is parsed as a JSON array.
    """
    filesystem.require_path_exists(spark, path, "the GeoJSON boundaries")
    json_array = _as_json_array(F.col("value"))
    schema = (
        f"array<struct<{_FEATURE_SCHEMA}, features array<struct<{_FEATURE_SCHEMA}>>>>"
    )
    documents = _read_json_documents(spark, path, multiline).select(
        F.inline(F.from_json(json_array, schema, {"mode": "FAILFAST"}))
    )
    features = documents.select(
        F.inline(F.coalesce("features", F.array(F.struct("properties", "geometry"))))
    )
    source_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    multipolygon_json = F.when(
        source_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    ).when(source_type == "MultiPolygon", coordinates)
    return features.select(
        F.col("properties.GEOID").try_cast("bigint").alias("geoid"),
        trimmed("properties.NAME").alias("name"),
        F.col("properties.STUSPS").alias("stusps"),
        F.col("properties.DIVISION").alias("division"),
        source_type.alias("source_type"),
        F.from_json(multipolygon_json, GEOMETRY_TYPE).alias("geometry"),
    )
