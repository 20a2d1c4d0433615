"""Check column expressions against hand-computed expected values."""

import math
from datetime import date

import pytest
import regex
from pyspark.sql import functions as F

from banktremor.functions import dates, geometry, keywords, numbers, strings
from banktremor.functions.statistics import fit_linear_regression
from tests.odd_tables import NBSP, square_ring


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(input, expected)`` pairs."""

    def assert_cases(function, cases, data_type="string"):
        inputs, expected = zip(*cases)
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        assert [
            row[0] for row in df.select(function(F.col("value"))).collect()
        ] == list(expected)

    return assert_cases


def test_trims_all_unicode_whitespace(check):
    space = "".join(regex.findall(r"\p{White_Space}", "".join(map(chr, range(0xD800)))))
    inner = f"\N{ZERO WIDTH SPACE}a{space * 2000}📉"
    check(strings.trimmed, [(space + inner + space, inner), (space, "")])


def test_clean_name(check):
    check(
        strings.clean_name,
        [
            (f"\t New  York{NBSP}\n", "New  York"),
            (NBSP, None),
            ("", None),
            (None, None),
        ],
    )


def test_tokens_and_words(check):
    check(
        strings.tokens,
        [
            (
                "Café U.S. bank's Q3_x 10% 𝐀 银行",
                ["café", "bank", "q3_x", "10", "银行"],
            ),
            ("", []),
        ],
    )
    check(
        strings.words,
        [("St. Oak's a_b ²", ["st", "oak", "s", "a", "b", "²"]), (None, None)],
    )


def test_parse_number(check):
    valid = [
        ("1.2E+07", 1.2e7),
        (f"{NBSP}-5\t", -5.0),
        ("+.5", 0.5),
        ("7.", 7.0),
        ("0", 0.0),
    ]
    invalid = [
        "n/a",
        "1,200",
        "(35)",
        "inf",
        "NaN",
        "1e999",
        "12d",
        "0x1p3",
        "1 2",
        "١٢",
        ".",
        "-",
        "",
        None,
    ]
    check(numbers.parse_number, valid + [(text, None) for text in invalid])


def test_parse_year(check):
    invalid = ["FY2020", "2020.5", "0", "10000", "-2020", "1e99", "2020f", None]
    check(
        numbers.parse_year,
        [("2020.0", 2020), (" 2.02e3", 2020), ("1", 1)]
        + [(text, None) for text in invalid],
    )


def test_ratios_never_raise_or_overflow(check):
    check(
        lambda value: numbers.safe_ratio(F.lit(1e300), value),
        [(2.0, 5e299), (0.0, None), (1e-300, None)],
        "double",
    )
    check(
        lambda value: numbers.relative_change(F.lit(1), value),
        [(-2, -1.5), (0, None), (-(2**63), -1.0)],
        "long",
    )


def test_severity_preserves_nulls_and_avoids_negative_zero(check):
    cases = [(-0.25, "0.25"), (0.0, "0.0"), (-0.0, "0.0"), (3.0, "0.0"), (None, None)]
    check(
        lambda value: numbers.downside_severity(value).cast("string"), cases, "double"
    )


def test_dates_are_parsed_in_utc(check):
    valid = [
        ("2019-12-31 22:30:00-04:00", date(2020, 1, 1)),
        ("2020-01-01T00:10:00+09:30", date(2019, 12, 31)),
        ("2020-01-01T23:59:59Z", date(2020, 1, 1)),
        ("2020-01-01 00:00:00", date(2020, 1, 1)),
        (f" 2020-02-29{NBSP}", date(2020, 2, 29)),
        ("1969-12-31 23:59:59", date(1969, 12, 31)),
    ]
    invalid = [
        "2019-02-29",
        "2020-13-01",
        "1/2/2020",
        "2020",
        "2020-01-01 10:00",
        "2020-01-01 10:00:60",
        "",
        None,
    ]
    check(
        lambda text: dates.utc_date(dates.parse_timestamp(text)),
        valid + [(text, None) for text in invalid],
    )


@pytest.mark.parametrize(
    ("grain", "first"),
    [("year", 2019), ("quarter", 8079), ("month", 24239), ("day", 18261)],
)
def test_periods_are_consecutive_across_year_boundary(check, grain, first):
    check(
        lambda day: dates.to_period(day, grain),
        [(date(2019, 12, 31), first), (date(2020, 1, 1), first + 1)],
        "date",
    )


def test_keywords(check):
    titles = [
        "FedEx gains",
        "Tech sector dips",
        "Stress Test due",
        "stress-test",
        "sec_x 𝐀fed",
        None,
    ]
    check(keywords.has_keyword, zip(titles, [True, True, True, False, True, None]))
    whole_word_matches = [False, False, True, False, False, None]
    check(
        lambda text: keywords.has_keyword(text, whole_word=True),
        zip(titles, whole_word_matches),
    )
    check(
        lambda text: keywords.has_keyword(text, []),
        [("Oil", True), ("", True), (None, None)],
    )
    check(
        lambda text: keywords.has_keyword(text, ["S&P (500)", "u.s."]),
        [("s&p (500)", True), ("upsy", False)],
    )
    check(
        keywords.keywords_found,
        [("Stress test: Fed, fed", "fed,stress test"), ("Oil", "")],
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        (
            [(None, 9.0), (1.0, 1.0), (2.0, 2.0), (4.0, 3.0), (7.0, None)],
            (3, 9 / 14, 0.5, math.sqrt(27 / 28)),
        ),
        ([(0.1, float(n)) for n in range(50)], (50, None, None, None)),
        ([(float(n), 0.1) for n in range(50)], (50, 0.0, 0.1, None)),
        ([(1.0, None)], (0, None, None, None)),
    ],
)
def test_fit_linear_regression(spark, points, expected):
    result = (
        spark.createDataFrame(points, "x double, y double")
        .select(*fit_linear_regression(F.col("y"), F.col("x")))
        .first()
    )
    assert list(result) == [
        value and pytest.approx(value, rel=1e-12) for value in expected
    ]


def test_projection_centre_and_antipode(check):
    check(
        geometry.project_vertex,
        [([-100.0, 45.0], (0.0, 0.0)), ([80.0, -45.0], (None, None))],
        "array<double>",
    )


def test_projection_preserves_area(spark):
    df = spark.createDataFrame(
        [([[square_ring(-80.0, 30.0, 0.01)]],)], f"shape {geometry.GEOMETRY_TYPE}"
    )
    centroid = df.select(
        geometry.compute_centroid(
            geometry.compute_ring_moments(geometry.project_geometry(F.col("shape")))
        )
    ).first()[0]
    sin_lat_delta = math.sin(math.radians(30.01)) - math.sin(math.radians(30))
    assert centroid.area == pytest.approx(
        geometry.EARTH_RADIUS_M**2 * math.radians(0.01) * sin_lat_delta, rel=1e-6
    )


def test_centroid_ignores_winding_order_and_starting_vertex(spark):
    exterior = square_ring(0.0, 0.0, 4.0)
    hole = square_ring(1.0, 1.0)
    shapes = [
        [[exterior, hole]],
        [[exterior[::-1], hole]],
        [[exterior[2:] + exterior[:3], hole[::-1]]],
    ]
    df = spark.createDataFrame(
        zip(shapes), "shape array<array<array<struct<x: double, y: double>>>>"
    )
    for (centroid,) in df.select(
        geometry.compute_centroid(geometry.compute_ring_moments(F.col("shape")))
    ).collect():
        assert tuple(centroid) == pytest.approx((15, 30.5 / 15, 30.5 / 15))
