"""ARC parsing, conversion and WARC round trips. All archives, the damaged ones too, are made up for the tests."""

import base64
import gzip
import hashlib
import random
import uuid
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from banktremor.llm.__main__ import main
from banktremor.llm.arc import UNKNOWN_DATE, convert_arc_to_warc, parse_arc
from banktremor.llm.archives import read_archives
from banktremor.llm.warc import parse_warc, with_original, write_warc
from tests.comparing import rows_of
from tests.llm.corpora import make_df

ARCHIVES_SCHEMA = pa.schema({"archive": pa.string(), "content": pa.binary()})
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def _make_arc_record(
    url, block, date="19961104142103", middle="text/html", address="192.0.2.1"
):
    return f"{url} {address} {date} {middle} {len(block)}\n".encode() + block + b"\n"


ARC_V1_HEADER = _make_arc_record(
    "filedesc://one.arc",
    b"1 0 Test\nURL IP-address\n",
    middle="text/plain",
    address="0",
)
ARC_V2_HEADER = _make_arc_record(
    "filedesc://two.arc",
    b"2 0 Test\nURL IP-address\n",
    middle="text/plain 200 - - 0 two.arc",
)


def _digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_stored_records(directory):
    """Yield each record's header fields and block without using the library. Each gzip member must hold one record."""
    for file in sorted(directory.glob("*.warc.gz")):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            member = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if member:
                header, _, block = member.partition(b"\r\n\r\n")
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                assert (version, block[int(fields["Content-Length"]) :]) == (
                    "WARC/1.1",
                    b"\r\n\r\n",
                )
                assert fields["WARC-Block-Digest"] == _digest(block[:-4])
                yield fields, block[:-4]


def test_parses_header_lines_by_arc_version(spark):
    v2_fields = "text/html 302 abc http://example.org/new 99 two.arc"
    v1_archive = ARC_V1_HEADER + _make_arc_record(
        "http://example.org/a b", HTTP_HEADER + b"one", middle=v2_fields
    )
    v2_archive = ARC_V2_HEADER + _make_arc_record(
        "http://example.org/old", HTTP_HEADER + ARC_V1_HEADER, middle=v2_fields
    )
    contents = [
        v1_archive + v2_archive,
        gzip.compress(v1_archive + v2_archive),
        gzip.compress(v1_archive) + gzip.compress(v2_archive),
    ]
    captures = parse_arc(make_df(spark, zip("abc", contents), ARCHIVES_SCHEMA)).where(
        "url LIKE 'http%'"
    )
    columns = (
        "offset",
        "arc_version",
        "url",
        "content_type",
        "result_code",
        "location",
        "http_head",
        "payload",
        "problem",
    )
    assert rows_of(captures.groupBy(*columns).count()) == [
        (
            len(ARC_V1_HEADER),
            1,
            "http://example.org/a b",
            v2_fields,
            None,
            None,
            HTTP_HEADER,
            b"one",
            None,
            3,
        ),
        (
            len(v1_archive + ARC_V2_HEADER),
            2,
            "http://example.org/old",
            "text/html",
            "302",
            "http://example.org/new",
        )
        + (HTTP_HEADER, ARC_V1_HEADER, None, 3),
    ]


def test_flags_corrupt_records_and_parses_the_rest(spark):
    valid_record = _make_arc_record("http://example.org/", HTTP_HEADER + b"fine")
    rows = [
        ("cut", ARC_V1_HEADER + valid_record + valid_record[:-3]),
        (
            "gzip",
            gzip.compress(ARC_V1_HEADER + valid_record)
            + gzip.compress(valid_record)[:25],
        ),
        (
            "length",
            valid_record.replace(
                b" %d\n" % len(HTTP_HEADER + b"fine"), b" 99999999999999\n"
            ),
        ),
        ("noise", ARC_V1_HEADER + b"\xff stray\n\nlines\n" + valid_record),
        ("empty", b""),
        ("null", None),
    ]
    captures = parse_arc(make_df(spark, rows, ARCHIVES_SCHEMA)).where(
        "NOT url <=> 'filedesc://one.arc'"
    )
    assert rows_of(captures, "archive", "problem", "payload") == [
        ("cut", None, b"fine"),
        ("cut", "truncated", b"fi"),
        ("gzip", None, b"fine"),
        ("gzip", "broken compression", b""),
        ("length", "truncated", b"fine\n"),
        ("noise", None, b"fine"),
        ("noise", "unreadable", b"\xff stray\n\nlines\n"),
    ]


def test_ids_dates_types_and_digests_are_derived(spark, tmp_path):
    parts = [
        ARC_V1_HEADER,
        _make_arc_record(
            "http://example.org/a b", HTTP_HEADER + b"page", "200102030405"
        ),
        _make_arc_record("dns:example.org", b"answer", "20010203040506789", "text/dns"),
        _make_arc_record(
            "ftp://example.org/file",
            HTTP_HEADER,
            "20011399000000",
            "no-type",
            "0.0.0.0",
        ),
        b"stray\n",
    ]
    archives = make_df(
        spark, [("s3://crawl/one.arc", b"".join(parts))], ARCHIVES_SCHEMA
    ).withColumn("offset", F.lit("taken"))
    convert_arc_to_warc(archives, str(tmp_path / "out"))
    fields_by_id = {
        fields["WARC-Record-ID"]: fields
        for fields, _ in _read_stored_records(tmp_path / "out")
    }
    uuid_names = [
        f"s3://crawl/one.arc#{len(b''.join(parts[:count]))}"
        for count in range(len(parts))
    ]
    records = [
        fields_by_id.pop(f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>")
        for name in uuid_names
    ]

    def get_header_values(header):
        return [fields.get(header) for fields in records]

    assert not fields_by_id and get_header_values("WARC-Type") == [
        "warcinfo",
        "response",
        "response",
        "resource",
        "metadata",
    ]
    assert get_header_values("WARC-Date")[1:] == [
        "2001-02-03T04:05:00Z",
        "2001-02-03T04:05:06Z",
        UNKNOWN_DATE,
        UNKNOWN_DATE,
    ]
    assert get_header_values("WARC-Payload-Digest") == [
        None,
        _digest(b"page"),
        _digest(b"answer"),
        _digest(HTTP_HEADER),
        None,
    ]
    assert get_header_values("WARC-Target-URI")[:2] == [
        None,
        "http://example.org/a%20b",
    ]
    assert get_header_values("WARC-IP-Address") == [
        None,
        "192.0.2.1",
        "192.0.2.1",
        None,
        None,
    ]
    assert get_header_values("Content-Type")[1:4] == [
        "application/http;msgtype=response",
        "text/dns",
        "application/octet-stream",
    ]


def test_payloads_round_trip_and_are_deduplicated(spark, many_partitions, tmp_path):
    rng = random.Random(0)
    bodies = [
        b"",
        b"tiny",
        b"\r\n\r\nWARC/1.1\r\n",
        *(rng.randbytes(500) for _ in range(30)),
    ]
    pages = [
        (f"http://example.org/{n}", bodies[3 if n % 3 == 0 else n % len(bodies)])
        for n in range(300)
    ]
    pages += [("http://example.org/huge", bytes(17 << 20))]
    records = [
        _make_arc_record(url, HTTP_HEADER + body, f"{2000 + n}0101")
        for n, (url, body) in enumerate(pages)
    ]
    archives = make_df(
        spark,
        [(f"{n}.arc", ARC_V1_HEADER + b"".join(records[n::4])) for n in range(4)],
        ARCHIVES_SCHEMA,
    )

    converted = convert_arc_to_warc(
        archives, str(tmp_path / "out"), min_revisit_bytes=5, archive_bytes=9_000
    )
    resolved = with_original(converted.where("url IS NOT NULL"), "url", "payload")
    first_url_by_body = {body: url for url, body in reversed(pages) if len(body) >= 5}
    actual = rows_of(
        resolved, "url", "original.url", "original.payload", "payload_digest", "problem"
    )
    assert actual == sorted(
        (url, first_url_by_body.get(body, url), body, _digest(body), None)
        for url, body in pages
    )

    stored = list(_read_stored_records(tmp_path / "out"))
    assert (
        len(stored) == len(pages) + 4
        and len(list((tmp_path / "out").glob("*.warc.gz"))) > 8
    )
    assert {block for fields, block in stored if fields["WARC-Type"] == "revisit"} == {
        HTTP_HEADER
    }
    assert sum(len(block) >= len(HTTP_HEADER) + 5 for _, block in stored) == len(
        first_url_by_body
    )


def test_parses_third_party_and_corrupt_warc_files(spark):
    def make_warc_record(block, digest):
        fields = f"warc-type: resource\r\nWARC-Target-URI: a:\r\n b\r\nWARC-Block-Digest: {digest}\r\n"
        return (
            f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    parts = [
        make_warc_record(b"x", _digest(b"x")),
        b"WARC/1.0\r\n\r\nmore\n",
        make_warc_record(b"y", _digest(b"x")),
        make_warc_record(b"z", "md5:0"),
    ]
    records = parse_warc(
        make_df(
            spark,
            [("a", b"".join(parts) + make_warc_record(b"cut", "")[:-5])],
            ARCHIVES_SCHEMA,
        )
    ).orderBy("offset")
    assert [(row.url, row.payload, row.problem) for row in records.collect()] == [
        ("a: b", b"x", None),
        (None, b"", "unreadable"),
        ("a: b", b"y", "wrong digest"),
        ("a: b", b"z", None),
        ("a: b", b"cu", "truncated"),
    ]


def test_write_warc_prevents_header_injection_and_overwrite(spark, tmp_path):
    rows = [("resource", "a:\r\nContent-Length: 9", None, None)] * 2
    records = spark.createDataFrame(
        rows, "record_type string, url string, http_head binary, payload binary"
    )
    write_warc(records, str(tmp_path / "out"))
    read_back = parse_warc(read_archives(spark, str(tmp_path / "out")))
    assert (
        rows_of(read_back, "url", "payload", "problem")
        == [("a:%0D%0AContent-Length: 9", b"", None)] * 2
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(records, str(tmp_path / "out"))


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        convert_arc_to_warc(
            make_df(spark, [], ARCHIVES_SCHEMA), str(tmp_path / "out")
        ).collect()
        == []
    )


def test_cli_converts_directory(spark, tmp_path):
    (tmp_path / "old.arc.gz").write_bytes(
        gzip.compress(
            ARC_V1_HEADER
            + _make_arc_record("http://example.org/", HTTP_HEADER + b"x") * 2
        )
    )
    main(
        [
            "convert_archives",
            "--archives",
            str(tmp_path / "*.arc.gz"),
            "--out",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert sorted(
        fields["WARC-Type"] for fields, _ in _read_stored_records(tmp_path / "out")
    ) == ["response", "revisit", "warcinfo"]


def test_corrupting_any_byte_of_gzip_member_preserves_other_records(spark):
    payloads = [b"first", b"second " * 9, b"third", random.Random(0).randbytes(30_000)]
    members = [
        gzip.compress(_make_arc_record(f"http://{n}.example/", HTTP_HEADER + body))
        for n, body in enumerate(payloads)
    ]
    target = members[1]
    prefix = gzip.compress(ARC_V1_HEADER) + members[0]
    suffix = members[2] + b"\0\0" + members[3]
    bit_flipped = [
        target[:offset] + bytes([target[offset] ^ 0x10]) + target[offset + 1 :]
        for offset in range(len(target))
    ]
    corrupted = [*bit_flipped, *(target[:offset] for offset in range(1, len(target)))]
    archives = make_df(
        spark,
        [(str(n), prefix + member + suffix) for n, member in enumerate(corrupted)],
        ARCHIVES_SCHEMA,
    )
    parsed = (
        parse_arc(archives).where("offset > 0").toArrow().sort_by("offset").to_pandas()
    )

    assert parsed.archive.nunique() == len(corrupted) and {
        "unverified",
        "broken compression",
    } < set(parsed.problem)
    for _, records in parsed.groupby("archive"):
        valid_payloads = list(records.payload[records.problem.isna()])
        has_problem = records.problem.notna().any()
        assert (
            valid_payloads
            == ([payloads[0], *payloads[2:]] if has_problem else payloads)
            and records.offset.is_unique
        )


def test_converts_records_after_corruption_and_never_refers_to_unverified_record(
    spark, tmp_path
):
    first, second, third = (
        gzip.compress(
            _make_arc_record(f"http://{n}/", HTTP_HEADER + b"same", f"1996010{n}")
        )
        for n in (1, 2, 3)
    )
    content = (
        gzip.compress(ARC_V1_HEADER) + first[:-8] + bytes(8 * [1]) + second + third
    )
    records = convert_arc_to_warc(
        make_df(spark, [("a", content)], ARCHIVES_SCHEMA), str(tmp_path / "warc")
    )
    assert records.select("record_id").distinct().count() == 5
    assert rows_of(
        records.dropna(subset="url"), "url", "record_type", "truncated", "refers_to_url"
    ) == [
        ("http://1/", "response", "unspecified", None),
        ("http://2/", "response", None, None),
        ("http://3/", "revisit", None, "http://2/"),
    ]
