"""Audits of converted archives. All archives, and the damage done to them, are made up for the tests."""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from banktremor.llm.__main__ import main
from banktremor.llm.arc import convert_arc_to_warc
from banktremor.llm.archives import read_archives
from banktremor.llm.migration import PRESERVED, audit_conversion, locate_records
from tests.comparing import rows_of
from tests.llm.corpora import make_arc_record, make_df

ARCHIVES_SCHEMA = pa.schema({"archive": pa.string(), "content": pa.binary()})
BODIES = [
    b"shared",
    b"shared",
    b"",
    b"to alter",
    b"to double",
    b"to damage",
    gzip.compress(b"inner"),
    b"twin",
    b"twin",
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return a directory containing an ARC file and another containing its WARC conversion."""
    arc_dir = tmp_path_factory.mktemp("old")
    warc_dir = tmp_path_factory.mktemp("new") / "warc"
    (arc_dir / "crawl one.arc").write_bytes(
        b"".join(make_arc_record(i, body) for i, body in enumerate(BODIES))
    )
    convert_arc_to_warc(
        read_archives(spark, str(arc_dir)), str(warc_dir), archive_bytes=900
    )
    return str(arc_dir), str(warc_dir)


@pytest.fixture(scope="module")
def members(spark, folders):
    """Return each capture's gzip member, read from the byte range reported by the audit."""
    report = rows_of(
        audit_conversion(*(read_archives(spark, folder) for folder in folders)),
        "url",
        "status",
        "place",
    )
    assert [status for _, status, _ in report] == [PRESERVED] * len(BODIES)
    return [
        Path(loc.archive.removeprefix("file:")).read_bytes()[
            loc.start : loc.start + loc.length
        ]
        for _, _, loc in report
    ]


def test_every_record_is_readable_at_reported_location(members):
    for i, (member, body) in enumerate(zip(members, BODIES)):
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        assert b"\r\nWARC-Target-URI: http://example.org/%d\r\n" % i in header
        assert block.partition(b"\r\n\r\n")[2][:-4] == (
            b"" if body in BODIES[:i] else body
        )


def test_audit_reports_each_discrepancy_type(spark, folders, members):
    def replace_in_member(index, old, new):
        return gzip.compress(gzip.decompress(members[index]).replace(old, new))

    corrupted = b"\0" + members[5][1:]
    unmatched = replace_in_member(2, b"urn:uuid:", b"urn:other:")
    altered = replace_in_member(3, b"to alter", b"altered!")
    altered_original = replace_in_member(7, b"twin", b"twig")
    content = b"".join(
        [
            corrupted,
            *members[1:3],
            altered,
            members[4] * 2,
            members[6],
            altered_original,
            members[8],
            unmatched,
        ]
    )
    report = audit_conversion(
        read_archives(spark, folders[0]),
        make_df(spark, [("new.warc.gz", content)], ARCHIVES_SCHEMA),
    )
    expected_statuses = "surplus missing orphaned preserved altered miscounted missing preserved altered altered"
    assert [
        status for _, status in rows_of(report, "url", "status")
    ] == expected_statuses.split()


def test_locates_records_in_uncompressed_files_and_multi_record_members(spark, members):
    first, second = map(gzip.decompress, members[3:5])
    compressed = gzip.compress(first + second)
    rows = [
        ("a plain", first + second),
        ("packed", compressed),
        ("empty", b""),
        ("null", None),
        (None, first),
    ]
    locations_df = locate_records(
        make_df(spark, rows, ARCHIVES_SCHEMA).withColumn("place", F.lit("taken"))
    )
    byte_ranges = [("a plain", 0, len(first + second)), ("packed", 0, len(compressed))]
    expected = [
        ("", 0, len(first), 0),
        *(
            (*byte_range, offset)
            for byte_range in byte_ranges
            for offset in (0, len(first))
        ),
    ]
    assert rows_of(locations_df, "place.*") == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversion(
            make_df(spark, [], ARCHIVES_SCHEMA), make_df(spark, [], ARCHIVES_SCHEMA)
        ).collect()
        == []
    )


def test_cli_fails_unless_all_records_are_preserved(spark, folders, tmp_path):
    arc_dir, warc_dir = folders
    main(
        [
            "audit_archives",
            "--archives",
            arc_dir,
            "--converted",
            warc_dir,
            "--out",
            str(tmp_path / "all"),
        ],
        spark,
    )
    first_warc_file = str(min(Path(warc_dir).glob("*.warc.gz")))
    with pytest.raises(SystemExit, match=r"\d missing"):
        main(
            [
                "audit_archives",
                "--archives",
                arc_dir,
                "--converted",
                first_warc_file,
                "--out",
                str(tmp_path / "some"),
            ],
            spark,
        )
