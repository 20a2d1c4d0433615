"""Per-entity lags, growth rates and tail labels for panel data.

A panel has one row per entity and period, so window size is bounded by the number of periods. All windows
here share the same partitioning and ordering, so chaining them requires only one shuffle and sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from banktremor.functions.numbers import (
    downside_severity,
    finite_or_null,
    relative_change,
    safe_ratio,
)
from banktremor.operators.cleaning import (
    available_columns,
    quoted,
    require_columns,
    nullify_non_finite,
)

# A period is labelled bad if its ROA change is below this quantile of the entity's ROA changes.
TAIL_QUANTILE = 0.2
GROWTH_MEASURES = ("asset", "dep", "banks", "nim")


@dataclass(frozen=True)
class PanelSpec:
    """The names of a panel's entity, period and label columns.

    By default, lags use the entity's preceding row, even across a gap. With ``calendar_strict``, which
    requires integer periods, lags use the exact period offset and are null if that period has no row.
    """

    entity: str
    period: str
    label: str
    calendar_strict: bool = False

    @property
    def history(self) -> WindowSpec:
        """Window partitioned by entity and ordered by period."""
        return Window.partitionBy(self.entity).orderBy(self.period)

    def previous(self, col_name: str, n: int = 1) -> Column:
        """Return the column lagged by ``n`` periods."""
        return (
            self.shifted(col_name, -n)
            if self.calendar_strict
            else F.lag(col_name, n).over(self.history)
        )

    def shifted(self, col_name: str, offset: int) -> Column:
        """Return the value exactly ``offset`` integer periods later, or null if that period has no row."""
        return F.first(col_name).over(self.history.rangeBetween(offset, offset))

    def gap(self) -> Column:
        """Return the number of integer periods missing before this row, or null for the entity's first row."""
        return F.col(self.period) - F.lag(self.period).over(self.history) - 1


AREA_YEAR = PanelSpec("stname", "year", "bad_year")
AREA_QUARTER = PanelSpec("stname", "quarter_no", "bad_quarter")
BANK_QUARTER = PanelSpec("cert", "repdte", "bad_quarter")


def panel_lag(
    panel: DataFrame, col_names: Sequence[str], spec: PanelSpec = AREA_YEAR, n: int = 1
) -> DataFrame:
    """Add ``<name>_l<n>``, the ``n``-period lag of each column."""
    return panel.withColumns(
        {f"{name}_l{n}": spec.previous(name, n) for name in col_names}
    )


def panel_diff(
    panel: DataFrame, col_names: Sequence[str], spec: PanelSpec = AREA_YEAR
) -> DataFrame:
    """Add the lag ``<name>_l1`` and first difference ``d<name>`` of each column."""
    diff_cols = {
        f"d{name}": finite_or_null(F.col(name) - F.col(f"{name}_l1"))
        for name in col_names
    }
    return panel_lag(panel, col_names, spec).withColumns(diff_cols)


def panel_growth(
    panel: DataFrame, col_names: Sequence[str], spec: PanelSpec = AREA_YEAR
) -> DataFrame:
    """Add the lag ``<name>_l1`` and growth rate ``d<name>`` of each column."""
    growth_cols = {
        f"d{name}": relative_change(F.col(name), F.col(f"{name}_l1"))
        for name in col_names
    }
    return panel_lag(panel, col_names, spec).withColumns(growth_cols)


def entity_quantile(
    col_name: str, spec: PanelSpec, quantile: float, earlier_only: bool = False
) -> Column:
    """Return a column's interpolated quantile over the entity's full history, or only its preceding rows."""
    frame_end = -1 if earlier_only else Window.unboundedFollowing
    return F.percentile(col_name, quantile).over(
        spec.history.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def tail_flag(col_name: str, threshold: Column) -> Column:
    """Return 1 if the column is strictly below the threshold, otherwise 0 (including when either is null)."""
    return F.when(F.col(col_name) < threshold, 1).otherwise(0)


def label_panel(
    financials: DataFrame, spec: PanelSpec = AREA_YEAR, quantile: float = TAIL_QUANTILE
) -> DataFrame:
    """Add return on assets (ROA), its change, growth rates, the bad-period label and downside severity.

    Thresholds are computed per entity so that low- and high-volatility entities are comparable.
    Growth rates are computed only for the measures present, and extra columns pass through.
    """
    require_columns(
        financials, [spec.entity, spec.period, "asset", "netinc"], "the panel"
    )
    measures = available_columns(financials, GROWTH_MEASURES)
    panel = nullify_non_finite(financials).withColumn(
        "roa", safe_ratio(F.col("netinc"), F.col("asset"))
    )
    panel = panel_growth(panel_diff(panel, ["roa"], spec), measures, spec).withColumns(
        {
            "droa_l1": spec.previous("droa"),
            spec.label: tail_flag("droa", entity_quantile("droa", spec, quantile)),
            "severity": downside_severity(F.col("droa")),
        }
    )
    growth_cols = [column for name in measures for column in (f"{name}_l1", f"d{name}")]
    derived_cols = [
        "roa",
        "roa_l1",
        "droa",
        "droa_l1",
        *growth_cols,
        spec.label,
        "severity",
    ]
    return panel.select(
        *[quoted(name) for name in financials.columns if name not in derived_cols],
        *derived_cols,
    )


def relabel_by_calendar(panel: DataFrame, spec: PanelSpec = AREA_YEAR) -> DataFrame:
    """Relabel a panel using calendar-strict lags, adding the gap length ``gap`` and ``label_differs``."""
    baseline_df = panel.withColumns({"_bridged": F.col(spec.label), "gap": spec.gap()})
    strict_df = label_panel(baseline_df, replace(spec, calendar_strict=True))
    return strict_df.withColumn(
        "label_differs", F.col(spec.label) != F.col("_bridged")
    ).drop("_bridged")


def label_point_in_time(
    panel: DataFrame, spec: PanelSpec = AREA_YEAR, quantile: float = TAIL_QUANTILE
) -> DataFrame:
    """Add the point-in-time ``<label>_then``, using a ``threshold`` from only the ``n_history`` prior changes."""
    prior_window = spec.history.rowsBetween(Window.unboundedPreceding, -1)
    threshold_df = panel.withColumns(
        {
            "n_history": F.count("droa").over(prior_window),
            "threshold": entity_quantile("droa", spec, quantile, earlier_only=True),
        }
    )
    label = tail_flag("droa", F.col("threshold"))
    return threshold_df.withColumns(
        {f"{spec.label}_then": label, "label_differs": label != F.col(spec.label)}
    )


def with_leads(
    panel: DataFrame,
    col_names: Sequence[str],
    horizons: Sequence[int],
    spec: PanelSpec = AREA_YEAR,
) -> DataFrame:
    """Add ``<name>_f<h>``, the value exactly ``h`` integer periods ahead, or null if that period is missing."""
    return panel.withColumns(
        {f"{name}_f{h}": spec.shifted(name, h) for h in horizons for name in col_names}
    )
