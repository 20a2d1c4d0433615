"""Files in and out. The file contents, the broken ones too, are made up for the tests."""

import gzip
import json
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from banktremor import filesystem, plans
from banktremor.errors import InputError, MissingDataError, OutputExistsError
from banktremor.operators.panel import label_panel
from banktremor.plans.banks.filings import filings_table
from banktremor.plans.fundamentals.storage import upsert_financials, panel_table
from banktremor.plans.plain_sql import plain_sql
from banktremor.sources import ingest, keyed_table
from banktremor.sources.csv_files import (
    read_fundamentals,
    read_headlines,
    read_labeled_text,
)
from banktremor.sources.geojson import SNIFF_BYTES, read_boundaries
from banktremor.sources.keyed_table import KeyedTable
from banktremor.sources.outputs import Outputs, publish_panel, read_panel
from banktremor.sources.tables import read_table
from banktremor.workspace import materialize
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.odd_tables import square_ring

TASK_FAILURE = (Py4JJavaError, PySparkException)


def _write_file(directory, name, content):
    (directory / name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    return str(directory / name)


def test_fundamentals_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}NETINC,Note.1,YEAR,STNAME,ASSET\r\n"
    content = header + '5," a, ""b""\n\\",2020.0, Oak ,1e3\r\nn/a,,2020,Elm,7\r\n'
    typed_df = ingest.ingest_fundamentals(
        spark, _write_file(tmp_path, "figures.csv", content)
    )
    assert typed_df.columns == [
        "netinc",
        "note.1",
        "year",
        "stname",
        "asset",
        "is_complete",
    ]
    assert rows_of(typed_df) == [
        (None, None, 2020, "Elm", 7.0, False),
        (5.0, ' a, "b"\n\\', 2020, "Oak", 1000.0, True),
    ]


def test_fundamentals_missing_required_columns_are_rejected(spark, tmp_path):
    with pytest.raises(InputError, match="year, netinc"):
        read_fundamentals(
            spark, _write_file(tmp_path, "figures.csv", "STNAME,ASSET\nOak,1\n")
        )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    _write_file(tmp_path, "a.csv", "STNAME,YEAR,ASSET,NETINC\nOak,2020,100,1\n")
    _write_file(
        tmp_path,
        "b [late] 50%.csv",
        '\r\nyear,"STNAME",NETINC,ASSET,DEP\r\n2021,Elm,2,200,9',
    )
    _write_file(
        tmp_path,
        "c.csv.gz",
        gzip.compress(b"NETINC,ASSET,YEAR,STNAME\n3,300,2022,Ash\n4,400\n"),
    )
    _write_file(tmp_path, "d.csv", "\n")
    assert rows_of(
        read_fundamentals(spark, str(tmp_path)),
        "stname",
        "year",
        "asset",
        "netinc",
        "dep",
    ) == [
        (None, None, "400", "4", None),
        ("Ash", "2022", "300", "3", None),
        ("Elm", "2021", "200", "2", "9"),
        ("Oak", "2020", "100", "1", None),
    ]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_line_breaks_in_quoted_fields_are_preserved(spark, tmp_path, line_end):
    text = "a\r\nb\nc\rd"
    headlines_path = _write_file(
        tmp_path, "log.csv", f'title,date{line_end}"{text}",2020-01-01{line_end}'
    )
    assert rows_of(read_headlines(spark, headlines_path)) == [(text, "2020-01-01")]
    sentences_path = _write_file(
        tmp_path, "sentences.csv", f'neutral,"{text}"{line_end}positive,up{line_end}'
    )
    assert rows_of(read_labeled_text(spark, sentences_path)) == [
        ("neutral", text),
        ("positive", "up"),
    ]


@pytest.mark.parametrize("first_end", ["\r\n", "\n"])
def test_reads_file_with_mixed_line_endings(spark, tmp_path, first_end):
    long_field = "x\r\n" * 700_000
    body = f'a,b\r\nc,d\n"e\r","f\r"\r\n"g\r",\r\n\r\n"h\r",\ni\r\nj,k"\r\n"{long_field}",l\r\nm,"n\r\n"\n'
    expected = [
        ("a", "b"),
        ("c", "d"),
        ("e\r", "f\r"),
        ("g\r", None),
        ("h\r", None),
        ("i", None),
        ("j", 'k"'),
    ]
    expected += [("m", "n\r\n"), (long_field, "l")]
    path = _write_file(tmp_path, "log.csv", f"title,date{first_end}{body}")
    assert rows_of(read_headlines(spark, path)) == expected
    assert rows_of(read_labeled_text(spark, path)) == sorted(
        [*expected, ("title", "date")]
    )
    unquoted_path = _write_file(
        tmp_path, "plain.csv", f"title,date{first_end}a,b\r\nc,d\n"
    )
    assert (
        rows_of(read_headlines(spark, unquoted_path, multiline=False)) == expected[:2]
    )


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    ("read", "content"),
    [
        (
            read_labeled_text,
            'neutral,"Fine, really"\npositive,Sales rose, but the bank failed\n',
        ),
        (
            read_headlines,
            "title,date,unused\nSales rose,2020-01-01,x,, but the bank failed\n",
        ),
    ],
)
def test_records_with_extra_fields_are_rejected(
    spark, tmp_path, read, content, multiline
):
    with pytest.raises(TASK_FAILURE, match="more than . fields.*but the bank failed"):
        read(
            spark, _write_file(tmp_path, "delivery.csv", content), multiline=multiline
        ).count()


def test_labeled_text_in_windows_1252(spark, tmp_path):
    record = '\xa0Positive ," café €5, ""up""…\n’"\n'
    path = _write_file(
        tmp_path,
        "sentences.csv",
        ("neutral,\n ,orphan\n" + record * 2).encode("cp1252"),
    )
    assert rows_of(ingest.ingest_labeled_text(spark, path)) == [
        ("positive", ' café €5, "up"…\n’', 2)
    ]
    assert rows_of(
        read_labeled_text(spark, _write_file(tmp_path, "utf.csv", "a,银行\n"), "UTF-8")
    ) == [("a", "银行")]


def test_headlines_are_partitioned_by_year_and_invalid_dates_quarantined(
    spark, tmp_path
):
    content = ',title,date,stock\n0,"Late\nnews",2019-12-31 22:30:00-04:00,A\n1,Old,2019-06-01,B\n2,Broken,ACME,\n'
    outputs = Outputs(spark, str(tmp_path / "out"))
    result = ingest.ingest_headlines(
        spark, _write_file(tmp_path, "log.csv", content), outputs
    )
    assert rows_of(result, "year", "title") == [
        (None, "Broken"),
        (2019, "Old"),
        (2020, "Late\nnews"),
    ]
    partition_dirs = Path(outputs.path("headlines_by_year", "parquet")).glob("year=*")
    assert sorted(directory.name for directory in partition_dirs) == [
        "year=2019",
        "year=2020",
    ]
    assert rows_of(outputs.read_parquet("headlines_quarantine"), "title", "date") == [
        ("Broken", "ACME")
    ]


@pytest.mark.parametrize("as_collection", [False, True])
def test_geojson_polygons_are_normalized_to_multipolygons(
    spark, tmp_path, as_collection
):
    ring = square_ring(-99.12345678901234, 1e-7)
    multipolygon = {
        "coordinates": [[ring], [square_ring(0, 0, 1)]],
        "type": "MultiPolygon",
    }
    geometries = [{"type": "Polygon", "coordinates": [ring, ring]}, multipolygon, None]
    properties = {"NAME": " Oak ", "STUSPS": "OK", "ALAND": 5}
    features = [
        {
            "type": "Feature",
            "properties": {"GEOID": geoid, **properties},
            "geometry": geometry,
        }
        for geoid, geometry in zip(["01", 2, 3], geometries)
    ]
    collection = json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=2
    )
    path = _write_file(
        tmp_path,
        "map.json",
        collection if as_collection else "\n".join(map(json.dumps, features)),
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    profile_df = ingest.ingest_boundaries(spark, path, outputs)
    assert rows_of(
        profile_df,
        "geoid",
        "name",
        "source_type",
        "n_polygons",
        "n_holes",
        "n_vertices",
        "min_lon",
    ) == [
        (1, "Oak", "Polygon", 1, 1, 10, ring[0][0]),
        (2, "Oak", "MultiPolygon", 2, 0, 10, ring[0][0]),
        (3, "Oak", None, 0, 0, 0, None),
    ]
    stored_rows = rows_of(
        read_table(spark, outputs.folder, "boundaries"), "geoid", "geometry"
    )
    assert stored_rows == [
        (1, [[ring, ring]]),
        (2, geometries[1]["coordinates"]),
        (3, None),
    ]


def _make_feature(geoid):
    return {"type": "Feature", "properties": {"GEOID": geoid}, "geometry": None}


def test_reads_geojson_files_with_mixed_layouts(spark, tmp_path):
    collection = {
        "type": "FeatureCollection",
        "features": [_make_feature(n) for n in range(50)],
    }
    _write_file(tmp_path, "a.json", json.dumps(collection, indent=2))
    _write_file(
        tmp_path,
        "b.json",
        "\n\n".join(json.dumps(_make_feature(n)) for n in range(50, 99)),
    )
    _write_file(
        tmp_path,
        "c.json",
        "\N{BYTE ORDER MARK}" + json.dumps(_make_feature(99), indent=1),
    )
    assert rows_of(read_boundaries(spark, str(tmp_path)), "geoid") == [
        (n,) for n in range(100)
    ]


def test_long_first_lines_are_parsed_on_executors(spark, tmp_path, monkeypatch):
    def make_large_feature(geoid):
        return _make_feature(geoid) | {"note": "x" * 2 * SNIFF_BYTES}

    collection = json.dumps(
        {
            "type": "FeatureCollection",
            "features": [make_large_feature(0), make_large_feature(1)],
        }
    )
    _write_file(tmp_path, "minified.json", "\N{BYTE ORDER MARK}" + collection)
    _write_file(
        tmp_path,
        "lines.json.gz",
        gzip.compress(
            "\n\n".join(json.dumps(make_large_feature(n)) for n in (2, 3)).encode()
        ),
    )
    _write_file(
        tmp_path,
        "wrapped [1] 5%.json",
        '{"features": ['
        + ",\n".join(json.dumps(make_large_feature(n)) for n in (4, 5))
        + "\n]}",
    )
    _write_file(tmp_path, "short.json", json.dumps(_make_feature(6)))
    _write_file(tmp_path, "blank.json", "\n")
    parsed_lengths, original_loads = [], json.loads
    monkeypatch.setattr(
        json,
        "loads",
        lambda text, **kwargs: parsed_lengths.append(len(text))
        or original_loads(text, **kwargs),
    )
    assert rows_of(read_boundaries(spark, str(tmp_path)), "geoid") == [
        (n,) for n in range(7)
    ]
    assert max(parsed_lengths) < SNIFF_BYTES


@pytest.mark.parametrize(
    "content",
    ['{"type": "Feature", "properties": {', json.dumps(_make_feature(1), indent=1) * 2],
)
def test_malformed_geojson_fails_the_job(spark, tmp_path, content):
    with pytest.raises(TASK_FAILURE):
        read_boundaries(spark, _write_file(tmp_path, "map.json", content)).collect()


@pytest.mark.parametrize("table", ingest.RAW_READERS)
def test_missing_files_fail_the_job(spark, tmp_path, table):
    with pytest.raises(MissingDataError, match="Cannot find"):
        ingest.RAW_READERS[table](spark, f"{tmp_path}/*.txt", multiline=True)


def test_csv_round_trip_is_exact(spark, tmp_path):
    texts = [
        "",
        None,
        " lead",
        "trail\t",
        'a"b',
        '"',
        "a\\",
        '\\"',
        "a,b",
        "x\r\ny",
        "\r",
        "#x",
        "null",
        "📉",
    ]
    timestamp = datetime(2020, 1, 1, 1, 2, 3, 456789, UTC)
    rows = [(text, 1e-310 * n + n / 7, timestamp) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, x double, t timestamp")
    outputs = Outputs(spark, str(tmp_path))
    outputs.write_csv(df, "rows")
    assert rows_of(outputs.read_csv("rows", df.schema)) == rows_of(df)


def test_overwrite_is_opt_in_and_preserves_unrelated_files(spark, tmp_path):
    unrelated_path = _write_file(tmp_path, "note.txt", "keep me")
    first_df, second_df = (
        spark.createDataFrame([(year,)], "year int") for year in (2019, 2020)
    )
    publish_panel(first_df, Outputs(spark, str(tmp_path)))
    with pytest.raises(OutputExistsError):
        publish_panel(second_df, Outputs(spark, str(tmp_path)))
    outputs = Outputs(spark, str(tmp_path), overwrite=True)
    publish_panel(second_df, outputs)
    assert (
        rows_of(read_panel(outputs))
        == rows_of(read_panel(outputs, second_df.schema))
        == [(2020,)]
    )
    assert Path(unrelated_path).exists()


def test_failed_overwrite_preserves_existing_panel(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path), overwrite=True)
    publish_panel(spark.createDataFrame([(2019,)], "year int"), outputs)
    with pytest.raises(TASK_FAILURE):
        publish_panel(
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("year")),
            outputs,
        )
    assert rows_of(read_panel(outputs)) == [(2019,)]


def test_read_panel_rejects_incomplete_writes_and_null_years(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path), overwrite=True)
    with pytest.raises(TASK_FAILURE):
        publish_panel(
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("year")),
            outputs,
        )
    with pytest.raises(MissingDataError):
        read_panel(outputs)
    publish_panel(spark.createDataFrame([(None,)], "year int"), outputs)
    with pytest.raises(InputError, match="no valid year"):
        read_panel(outputs)


def _simulate_crash_before_commit(table_dir):
    """Delete the latest version manifest so the last upsert appears to have crashed just before committing."""
    latest_manifest = max(Path(table_dir).glob("versions/[0-9]*.json"))
    latest_manifest.unlink()
    latest_manifest.with_name(f".{latest_manifest.name}.crc").unlink(missing_ok=True)


def test_upsert_rewrites_only_affected_partitions_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    schema = "id int, year int, x string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id", "year"], F.col("year"))
    assert table.read().collect() == []
    table.upsert(
        spark.createDataFrame([(1, 2019, "a"), (1, 2020, "b"), (2, 2020, "c")], schema)
    )
    snapshot_df = table.read()
    updates_df = spark.createDataFrame([(1, 2020, None)], schema)
    table.upsert(updates_df)
    _simulate_crash_before_commit(tmp_path)
    assert rows_of(table.read()) == rows_of(snapshot_df)
    table.upsert(updates_df)
    assert rows_of(table.read()) == [(1, 2019, "a"), (1, 2020, None), (2, 2020, "c")]
    replaced_dir, uncommitted_dir = table.superseded_folders()
    assert replaced_dir.endswith("=2020_0") and uncommitted_dir.endswith("=2020_0")
    assert not any(
        directory in file
        for directory in (replaced_dir, uncommitted_dir)
        for file in table.read().inputFiles()
    )
    assert (1, 2020, "b") in rows_of(snapshot_df)


def test_upsert_path_lookups_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    schema = "id int, year int"
    lookups = []
    original_locate = filesystem._locate
    table = KeyedTable(spark, str(tmp_path), schema, ["id", "year"], F.col("year"))
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda *args: lookups.append(args) or original_locate(*args),
    )

    def upsert_and_count_lookups(row_id):
        lookups.clear()
        table.upsert(spark.createDataFrame([(row_id, 2020)], schema))
        return len(lookups)

    baseline_count = [upsert_and_count_lookups(row_id) for row_id in range(3)][-1]
    for version in range(4, 1_000):
        shutil.copy(
            tmp_path / "versions/0000000003.json",
            tmp_path / f"versions/{version:010}.json",
        )
    upsert_and_count_lookups(3)
    assert upsert_and_count_lookups(4) == baseline_count
    assert rows_of(table.read(), "id") == [(row_id,) for row_id in range(5)]


def test_single_row_upsert_rewrites_one_bucket(spark, tmp_path):
    df = spark.range(100).withColumn("year", F.lit(2020))
    table = KeyedTable(
        spark, str(tmp_path), df.schema, ["id", "year"], F.col("year"), buckets=4
    )
    table.upsert(df)
    files_before = set(table.read().inputFiles())
    table.upsert(df.filter("id = 7"))
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        4,
        1,
    )
    assert rows_of(table.read()) == rows_of(df)


@pytest.mark.parametrize(
    "broadcast_bytes", [keyed_table.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_filings_upsert_handles_out_of_order_and_duplicate_batches(
    spark, odd_tables, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed_table, "BROADCAST_BYTES", broadcast_bytes)
    filings_df = read_table(spark, odd_tables, "filings")
    table = filings_table(spark, str(tmp_path))
    for remainder in (2, 0, 1, 2):
        table.upsert(filings_df.filter(F.col("filing_id") % 3 == remainder))
    expected = run_sql(odd_tables, plain_sql("filings_upsert"))
    assert_same_rows(table.read().select(*expected.column_names), expected)


def test_upsert_financials_recovers_from_crash_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    financials_df = materialize(
        plans.fundamentals_clean(spark, odd_tables).drop("row_id")
    )
    history_df = label_panel(financials_df.filter("year < 2023"))
    new_year_df = financials_df.filter("year = 2023")
    table = panel_table(spark, str(tmp_path), history_df.schema)
    table.upsert(history_df)
    first_attempt_rows = rows_of(upsert_financials(table, new_year_df))
    _simulate_crash_before_commit(tmp_path)
    assert rows_of(upsert_financials(table, new_year_df)) == first_attempt_rows
    assert upsert_financials(table, new_year_df).collect() == []
    assert_same_rows(table.read(), run_sql(odd_tables, plain_sql("labeled_panel")))

    restated_df = financials_df.filter("stname = 'Flat' AND year = 2021").withColumn(
        "dep", F.lit(1400.0)
    )
    assert rows_of(
        upsert_financials(table, restated_df), "year", "change_kind", "ddep"
    ) == [(2021, "revised", 1.0)]
