"""Bank-level transformations: latest quarterly filings, the bank panel and rollups by headquarters area."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.functions.dates import to_period
from banktremor.functions.numbers import parse_year, safe_ratio
from banktremor.functions.strings import clean_name, trimmed
from banktremor.operators.cleaning import drop_null_rows, get_latest_rows
from banktremor.operators.joins import broadcast_join_by_period, lookup
from banktremor.operators.panel import BANK_QUARTER, label_panel

REPORT_KEY = ("cert", "repdte")
REPORT_RECENCY = ("filed_at", "filing_id")
UNASSIGNED_AREA = "(unassigned)"


def get_latest_filings(filings: DataFrame) -> DataFrame:
    """Deduplicate filings, keeping the entire most recently filed row for each report regardless of load order."""
    return get_latest_rows(filings, REPORT_KEY, REPORT_RECENCY)


def build_bank_panel(filings: DataFrame) -> DataFrame:
    """Build the labelled bank-quarter panel. Incomplete filings are dropped, with no fallback to superseded ones."""
    return label_panel(
        drop_null_rows(get_latest_filings(filings), ["asset", "netinc"]), BANK_QUARTER
    )


def get_headquarters(institutions: DataFrame) -> DataFrame:
    """Return ``cert``, ``name`` and trimmed ``stname`` for banks with a known area."""
    return institutions.select(
        "cert", "name", clean_name("stname").alias("stname")
    ).dropna(subset="stname")


def rollup_to_region(
    filings: DataFrame, institutions: DataFrame, quarterly: bool = False
) -> DataFrame:
    """Aggregate by area and year, taking balances from each bank's last report of the year and income from all reports.

    Banks without a known area are grouped under '(unassigned)' so that totals stay complete. With ``quarterly``, the
    result is also grouped by ``quarter``.
    """
    period_cols = {"year": F.year("repdte")} | (
        {"quarter": F.quarter("repdte")} if quarterly else {}
    )
    bank_totals = (
        get_latest_filings(filings)
        .withColumns(period_cols)
        .groupBy("cert", *period_cols)
        .agg(
            F.count("*").alias("n_reports"),
            *[
                F.max_by(balance, "repdte").alias(balance)
                for balance in ("asset", "dep")
            ],
            *[F.sum(income).alias(income) for income in ("netinc", "nim")],
        )
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("n_reports", "asset", "dep", "netinc", "nim")
    ]
    return (
        bank_totals.join(get_headquarters(institutions), "cert", "left")
        .fillna({"stname": UNASSIGNED_AREA})
        .groupBy("stname", *period_cols)
        .agg(F.count("*").alias("banks"), *totals)
        .withColumn("roa", safe_ratio(F.col("netinc"), F.col("asset")))
    )


def failure_events(failures: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the ``stname`` and ``year`` of outright bank failures, excluding assisted banks."""
    events = (
        failures.filter(F.col("restype") == "FAILURE")
        .select(
            F.col("pstalp").alias("stusps"), parse_year(F.col("failyr")).alias("year")
        )
        .dropna()
        .distinct()
    )
    areas = boundaries.select("stusps", trimmed("name").alias("stname"))
    return lookup(areas, events, ["stusps"], "inner").select("stname", "year")


def reconcile_totals(rollup_df: DataFrame, reported_df: DataFrame) -> DataFrame:
    """Reconcile area-year totals from the filings with the reported totals, for years that have filings.

    ``source`` indicates which inputs contain the area-year, and each ``_gap`` is relative to the reported value.
    """
    measures = ("asset", "netinc")
    filed = rollup_df.select(
        "stname",
        "year",
        "n_reports",
        *[F.col(name).alias(f"filed_{name}") for name in measures],
    )
    reported = reported_df.select(
        "stname", "year", *[F.col(name).alias(f"reported_{name}") for name in measures]
    )
    reported = broadcast_join_by_period(
        reported, filed.select("year").distinct(), "year", "inner"
    )
    source = (
        F.when(F.isnull("n_reports"), "reported")
        .when(F.isnull("reported_asset"), "filed")
        .otherwise("both")
    )
    columns = []
    for name in measures:
        actual = F.col(f"filed_{name}")
        expected = F.col(f"reported_{name}")
        columns += [
            actual,
            expected,
            safe_ratio(actual - expected, F.abs(expected)).alias(f"{name}_gap"),
        ]
    return filed.join(reported, ["stname", "year"], "full").select(
        "stname", "year", source.alias("source"), *columns
    )


def label_failures_by_horizon(
    reports: DataFrame,
    failures: DataFrame,
    horizons: Sequence[int],
    observed_until: date | str | None = None,
) -> DataFrame:
    """Return one row per report and ``horizon``, with ``fails`` set if the bank first failed within that many quarters.

    A horizon is kept only if its last quarter ends by ``observed_until``, which defaults to the latest date in
    ``failures``. Later outcomes are right-censored, so a missing record does not imply survival. Reports from the
    quarter of a failure onwards are dropped.
    """
    month_day_year = F.regexp_extract(
        trimmed("faildate"), r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", 0
    )
    fail_date = F.regexp_replace(
        month_day_year, r"(.+)/(.+)/(.+)", "$3-$1-$2"
    ).try_cast("date")
    cutoff_date = F.lit(
        observed_until or failures.select(F.max(fail_date)).first()[0]
    ).cast("date")
    first_failures = (
        failures.filter(F.col("restype") == "FAILURE")
        .groupBy("cert")
        .agg(F.min(fail_date).alias("failed_on"))
    )

    quarter = to_period("repdte", "quarter")
    horizon = F.col("horizon")
    quarters_to_failure = to_period("failed_on", "quarter") - quarter
    return (
        reports.join(first_failures, "cert", "left")
        .filter(quarters_to_failure.isNull() | (quarters_to_failure > 0))
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .filter(quarter + horizon < to_period(F.date_add(cutoff_date, 1), "quarter"))
        .withColumn("fails", F.when(quarters_to_failure <= horizon, 1).otherwise(0))
        .drop("failed_on")
    )


def market_concentration(
    reports: DataFrame, amount_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the market concentration of ``amount_col`` per group, excluding banks without a positive amount.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of squared percentage shares, so 10,000 means a single bank.
    """
    amount = F.col(amount_col).cast("double")
    total = F.sum(amount)
    return (
        reports.filter(amount > 0)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_banks"),
            F.sum(amount_col).alias(f"total_{amount_col}"),
            (F.max(amount) / total).alias("top_share"),
            (10_000 * F.sum(amount * amount) / (total * total)).alias("hhi"),
        )
    )
