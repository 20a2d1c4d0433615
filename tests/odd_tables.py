"""Small raw tables full of odd rows and hot keys. All names, texts and corruptions are made up for the tests."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
NAN = math.nan
AREAS = [
    "Hub",
    "District Of Oak",
    "Côte",
    "New Hub",
    "Ｚed",
    "𝐀stral",
    *(f"Shire{n}" for n in range(18)),
]
TICKERS = ["FUND", "ACME", "VOLT", "CHIP", "SHOP"]
SENTIMENT_PHRASES = {
    "negative": ["loss widens", "default risk", "probe", "shares fall"],
    "neutral": ["meeting held", "report due", "names officer", "café opens"],
    "positive": ["profit rises", "record gain", "upgrade", "shares rally"],
}
TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
INSTANT = pa.timestamp("us", "UTC")


def square_ring(x, y, size=1.0):
    """Return a square as a closed counter-clockwise ring."""
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def _build_fundamentals(rng):
    rows = []
    for area in AREAS:
        asset = rng.randint(2_000, 90_000)
        for year in range(2006, 2024):
            asset = int(asset * rng.uniform(0.95, 1.12))
            income = int(asset * rng.gauss(0.006, 0.008))
            if rng.random() > 0.07:
                amounts = [
                    asset,
                    income,
                    int(asset * rng.uniform(0.6, 0.8)),
                    rng.randint(3, 9),
                    asset // 30,
                ]
                rows.append([area, *map(str, [year, *amounts]), "12", None])
    for raw_value in [
        "n/a",
        "1,200",
        "(35)",
        "inf",
        "NaN",
        "",
        None,
        "0",
        "-0",
        "1e999",
        "12d",
        "0x1p3",
        "١٢",
        " 5E3\t",
    ]:
        for column in (2, 4, 6):
            rng.choice(rows)[column] = raw_value
    for row, year in zip(
        rng.sample(rows, 8),
        ["{}.0", "FY{}", "{}.5", NBSP + "{}", "+{}.", "{}0e-1", "{}0", "0"],
    ):
        row[1] = year.format(row[1])
    for row, name_template in zip(
        rng.sample(rows, 6), ["\t{} ", NBSP + "{}" + EM_SPACE, " ", "", None, "HUB"]
    ):
        row[0] = name_template and name_template.format(row[0])
    for row, remark in zip(
        rng.sample(rows, 7),
        ['say "hi", ok', "a\\", "x\ny", "x\r\ny\r", "  ", "", "📉 é"],
    ):
        row[8] = remark
    rows += [
        ["Flat", str(year), "1000", "10", "700", "4", "30", "", None]
        for year in range(2012, 2022)
    ]
    rows += [["Once", "2016", "-500", "5", None, None, None, None, None]]
    rows += [
        ["Hub", "2018", "50000", str(300 + n), "30000", "5", "900", "1", None]
        for n in range(len(rows) // 2)
    ]
    rows += [["Hub", "2018", "50000", "n/a", "30000", "5", "900", "1", None]]
    column_names = [
        "stname",
        "year",
        "asset",
        "netinc",
        "dep",
        "banks",
        "nim",
        "numemp",
        "remark",
    ]
    return {"row_id": LONG} | dict.fromkeys(column_names, TEXT), [
        [n, *row] for n, row in enumerate(rows)
    ]


def _build_boundaries(rng):
    shapes = [[[square_ring(-100.0 + n % 5, 40.0 + n // 5)]] for n in range(22)]
    hole = square_ring(-99.75, 40.25, 0.5)
    shapes[0][0].append(hole)
    shapes[12].append([hole[::-1]])
    shapes[2][0][0].reverse()
    shapes[3][0][0].insert(1, shapes[3][0][0][0])
    names = ["Hub ", "District of Oak", NBSP + "Côte", *AREAS[3:22]]
    isolated_ring = square_ring(-80.0, 30.0)
    edge_case_shapes = [
        None,
        [],
        [[]],
        [[isolated_ring], None],
        [[isolated_ring, None]],
        [[isolated_ring[:-1]]],
        [[[isolated_ring[0], isolated_ring[1], isolated_ring[0]]]],
        [[[isolated_ring[0], None, isolated_ring[2], isolated_ring[0]]]],
        [[[isolated_ring[0], [NAN, 1.0], isolated_ring[2], isolated_ring[0]]]],
        [[[isolated_ring[0], [None, 1.0], isolated_ring[2], isolated_ring[0]]]],
        [[[isolated_ring[0], [1.0, 2.0, 3.0], isolated_ring[2], isolated_ring[0]]]],
        [[square_ring(80.0, -45.0)]],
        [[square_ring(-70.0, 30.0), square_ring(-70.0, 30.0)[::-1]]],
        [[[[-60.0, 30.0], [-61.0, 30.0], [-61.0, 30.0], [-60.0, 30.0]]]],
        [[square_ring(-105.0, 35.0, 5.0)]],
        [[isolated_ring]],
    ]
    names += ["Hub"] * (len(edge_case_shapes) - 3) + ["Atlantis", "Flat", "Once"]
    divisions = ["North", "South", "north", None]
    areas = enumerate(zip(names, shapes + edge_case_shapes))
    rows = [
        [n + 1, name, f"C{n % 30}", rng.choice(divisions), shape]
        for n, (name, shape) in areas
    ]
    rows[-1][3] = "Lonely"
    geometry_type = pa.list_(pa.list_(pa.list_(pa.list_(DOUBLE))))
    return {
        "geoid": LONG,
        "name": TEXT,
        "stusps": TEXT,
        "division": TEXT,
        "geometry": geometry_type,
    }, rows


def _build_sentences(rng):
    rows = []
    for _ in range(150):
        sentiment = rng.choice(list(SENTIMENT_PHRASES))
        label = rng.choice(
            [
                sentiment,
                sentiment,
                sentiment.upper(),
                f" {sentiment}{NBSP}",
                rng.choice(list(SENTIMENT_PHRASES)),
            ]
        )
        rows.append(
            [
                label,
                f"The bank's {rng.choice(SENTIMENT_PHRASES[sentiment])}, and {rng.choice(SENTIMENT_PHRASES[sentiment])} in Q3_x",
            ]
        )
    rows += [["neutral", "Report due"]] * 80
    rows += [[None, "profit"], [" ", "loss"], ["positive", None], ["negative", ""]]
    rows += [["neutral", "the and"], ["neutral", " "]]
    rows += [
        ["positive", 'gain "€5"\r\n… 银行 📉 \x81 gain gain '],
        ["mixed", "loss widens " * 400],
    ]
    return {"sentence_id": LONG, "label": TEXT, "text": TEXT}, [
        [n, *row] for n, row in enumerate(rows)
    ]


def _build_headlines(rng):
    prefixes = [
        "Fed:",
        "SEC",
        "Sector",
        "FDIC and Fed",
        "Stress Test",
        "stress-test",
        "bank  run",
        "Oil",
        "sec_x",
        "𝐀fed",
    ]
    rows = []
    for _ in range(300):
        day = date(
            rng.choice([2011, 2014, 2015, 2016, 2018, 2019, 2020, 2020]), 1, 1
        ) + timedelta(rng.randrange(150))
        timestamp = day.isoformat() + rng.choice(
            ["", " 23:30:00-05:00", "T00:10:00+09:30", " 12:00:00", "T08:00:00Z"]
        )
        title = f"{rng.choice(prefixes)} {rng.choice(rng.choice(list(SENTIMENT_PHRASES.values())))}"
        rows.append(
            [
                title,
                timestamp,
                rng.choice([*TICKERS, "FUND", "FUND", "fund", "", None, "GONE"]),
            ]
        )
    timestamps = [
        "2019-12-31 22:30:00-04:00",
        f"{NBSP}2016-02-29\n",
        "2019-02-29",
        "3/4/2019",
        "2019-1-1",
        "2019",
        "",
    ]
    timestamps += [
        None,
        "2019-01-01 24:00:00",
        "2019-01-01 10:00",
        "2019-01-01Z",
        "2019-01-01 10:00:00.5",
        "0000-01-01",
    ]
    timestamps += ["2091-01-01", "1969-12-31 23:59:59", "2019-01-01 10:00:00+25:00"]
    rows += [["Fed probe", timestamp, "ACME"] for timestamp in timestamps]
    titles = [
        None,
        "",
        "fed",
        'Fed "says"\\\nprofit, rises ',
        "word " * 3000 + "regulation upgrade",
        "FED PROBE",
    ]
    rows += [[title, "2020-02-03", "ACME"] for title in titles]
    rows = [[n, *row] for n, row in enumerate(rows)]
    return {"headline_id": LONG, "title": TEXT, "date": TEXT, "stock": TEXT}, rows + [
        rows[-1]
    ] * 160 + rows[:9]


def _build_aliases(_):
    rows = [[area, area] for area in AREAS]
    rows += [
        ["St. Oak's Town", " District Of Oak"],
        ["  twin  CITY", "Shire1"],
        ["Twin City", "Shire2"],
        rows[0],
    ]
    rows += [
        ["--", "Hub"],
        [None, "Hub"],
        ["Nowhere", None],
        ["Nowhere", " "],
        ["Atlantis", "Atlantis"],
    ]
    return {"phrase": TEXT, "stname": TEXT}, rows + [["a b c d e f g h i j", "Flat"]]


def _build_articles(rng):
    places = [*AREAS, *["Hub"] * 12]
    places += [
        "st oak-s\nTOWN",
        "twin, city",
        "Hubs",
        "Atlantis",
        "Nowhere",
        "a b c d e f g h i j",
    ]
    rows = []
    for n in range(900):
        year = 2020 if n % 3 == 0 else rng.randrange(2014, 2021)
        published_at = datetime(year, 1, 1, tzinfo=UTC) + timedelta(
            minutes=rng.randrange(200_000)
        )
        delay = timedelta(hours=rng.choice([0, 1, 1, 1, 24, 25, 336, 337, 2000]))
        body = f"In {rng.choice(places)} the {rng.choice(['Fed', 'mill'])} met {rng.choice(places)}"
        rows.append(
            [
                published_at,
                published_at + delay,
                "Wire",
                rng.choice([*TICKERS, "FUND", "FUND", None, "GONE"]),
                body,
            ]
        )
    rows = [[n, *row, rng.gauss(0, 3)] for n, row in enumerate(rows)]
    for row in rows:
        row[6] -= 5 * ("Hub" in row[5] and row[1].year in (2017, 2018))
    bodies = [None, "", "new " * 4000 + "Hub"]
    tones = [None, NAN, math.inf, 0]
    for column, value in [
        (1, None),
        *[(5, body) for body in bodies],
        *[(6, tone) for tone in tones],
    ]:
        rng.choice(rows)[column] = value
    rows[1][2] = rows[1][1] - timedelta(days=400)
    columns = {
        "published_at": INSTANT,
        "received_at": INSTANT,
        "publisher": TEXT,
        "ticker": TEXT,
        "body": TEXT,
    }
    return {"article_id": LONG, **columns, "tone": DOUBLE}, rows + rows[:20] + [
        rows[30]
    ] * 450


def _build_filings(rng):
    rows = []
    for cert in range(1, 17):
        for year in range(2017, 2021):
            for month, day in rng.sample(
                [(3, 31), (6, 30), (9, 30), (12, 31)], rng.choice([3, 4, 4])
            ):
                for _ in range(rng.choice([1, 1, 1, 2, 3])):
                    filed_at = datetime(year, month, day, tzinfo=UTC) + timedelta(
                        rng.choice([30, 30, 60])
                    )
                    asset = rng.randint(900, 1100) * 10 ** (cert % 9)
                    amounts = [
                        asset,
                        int(asset * rng.gauss(0.004, 0.01)),
                        asset * 7 // 10,
                        asset // 99,
                    ]
                    rows.append([cert, date(year, month, day), filed_at, *amounts])
    for column in range(3, 7):
        for value in (None, None, None, 0):
            rng.choice(rows)[column] = value
    rng.shuffle(rows)
    rows = [[n, *row] for n, row in enumerate(rows)]
    columns = {
        "filing_id": LONG,
        "cert": LONG,
        "repdte": pa.date32(),
        "filed_at": INSTANT,
    }
    return (
        columns | dict.fromkeys(["asset", "netinc", "dep", "nim"], LONG),
        rows + [rows[7]] * 190,
    )


def _build_institutions(_):
    areas = ["Hub"] * 6 + [
        " Hub\t",
        "HUB",
        "",
        None,
        "Côte",
        "Côte",
        "Shire1",
        "Shire2",
    ]
    rows = [
        [cert, "First Bank", None, area, "NM"] for cert, area in enumerate(areas, 1)
    ]
    return {"cert": LONG} | dict.fromkeys(
        ["name", "city", "stname", "bkclass"], TEXT
    ), rows


def _build_failures(_):
    cases = [
        (1, "C0", "3/9/2019", "2019", "FAILURE"),
        (1, "C0", "12/1/2019", " 2019.0", "FAILURE"),
        (2, "C0", "1/5/2021", "2021", "FAILURE"),
        (3, "C2", "2/30/2018", "N/A", "FAILURE"),
        (4, "C3", "6/1/2018", "2018", "ASSISTANCE"),
        (None, "C7", None, "2015", "FAILURE"),
        (5, "C1", " 7/4/2020", "2020", "FAILURE"),
        (6, None, "soon", "2016", "FAILURE"),
        (7, "ZZ", "", None, None),
    ]
    rows = [
        [n, cert, "BANK", *rest, None, None] for n, (cert, *rest) in enumerate(cases)
    ]
    text_columns = dict.fromkeys(
        ["name", "pstalp", "faildate", "failyr", "restype"], TEXT
    )
    return {
        "fin": LONG,
        "cert": LONG,
        **text_columns,
        "qbfasset": LONG,
        "cost": LONG,
    }, rows


def _build_listings(_):
    rows = zip(
        TICKERS,
        TICKERS,
        ["banking", None, "energy", "technology", "retail"],
        [None, 1, 1, 9, 11],
    )
    return {"ticker": TEXT, "company": TEXT, "sector": TEXT, "cert": LONG}, list(rows)


def _build_price_bars(rng):
    rows = []
    for ticker in TICKERS:
        close_price = 20.0
        for day in (
            date(2020, 1, 2) + timedelta(n) for n in range(140) if not 40 < n < 52
        ):
            if day.weekday() < 5:
                open_price = close_price
                close_price = close_price * rng.uniform(0.96, 1.04)
                rows.append(
                    [
                        ticker,
                        day,
                        open_price,
                        close_price * 1.05,
                        close_price * 0.95,
                        close_price,
                        rng.choice([0, 100, 900, None]),
                    ]
                )
    for column in range(2, 6):
        for value in (None, NAN, 0.0, -1.0, math.inf):
            rng.choice(rows)[column] = value
    rows += [["ONCE", date(2020, 3, 2), 1.0, 1.0, 1.0, 1.0, 0]]
    rows += [
        ["FUND", date(2020, 3, 2), 20.0, 21.0, 19.0, 18 + n / 100, 5]
        for n in range(230)
    ]
    price_columns = dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price"], DOUBLE
    )
    columns = {
        "bar_id": LONG,
        "ticker": TEXT,
        "trade_date": pa.date32(),
        **price_columns,
        "volume": LONG,
    }
    return columns, [[n, *row] for n, row in enumerate(rows)]


_BUILDERS = {
    "area_aliases": _build_aliases,
    "articles": _build_articles,
    "boundaries": _build_boundaries,
    "failures": _build_failures,
    "filings": _build_filings,
    "fundamentals": _build_fundamentals,
    "headlines": _build_headlines,
    "institutions": _build_institutions,
    "labeled_sentences": _build_sentences,
    "listings": _build_listings,
    "price_bars": _build_price_bars,
    "stop_words": lambda _: ({"word": TEXT}, [["and"], ["in"], ["the"]]),
}


def write_edge_case_tables(output_dir: Path, empty=(), missing=()) -> str:
    """Write the tables to Parquet with shuffled rows and return the output directory.

    Tables named in `empty` are written with no rows, and those in `missing` are skipped.
    """
    for name, build in _BUILDERS.items():
        rng = random.Random(name)
        columns, rows = build(rng)
        rows = [] if name in empty else rng.sample(rows, len(rows))
        if name not in missing:
            table = pa.Table.from_pylist(
                [dict(zip(columns, row)) for row in rows], pa.schema(columns)
            )
            pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
