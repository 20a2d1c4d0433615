"""Event study using staggered difference-in-differences, to estimate effects net of the common trend.

A simple mean by offset confounds the event with shocks common to all units. Following Callaway and Sant'Anna (2021),
units whose first event falls in the same period form a *cohort*. Their change from the period before the event is
compared with that of not-yet-treated units over the same two periods. Units that are already treated are never used
as controls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banktremor.functions.statistics import exact_mean
from banktremor.operators.reshaping import unpivot_metrics
from banktremor.operators.significance import with_student_test
from banktremor.workspace import materialize

# Offset of the base period that all changes are measured from.
BASE_OFFSET = -1

# Standard errors this small, relative to the compared values, are floating-point noise.
_ROUNDING_TOLERANCE = 1e-12


def event_effects(
    panel: DataFrame,
    events: DataFrame,
    entity: str,
    period: str,
    outcomes: Sequence[str],
    max_offset: int,
) -> DataFrame:
    """Estimate and test the mean ``effect`` per outcome (``metric``) and ``offset`` from a unit's first event.

    Cohorts are weighted by their number of treated units. ``std_error`` is clustered by unit, since a unit may be a
    control for several cohorts and treated in a later one. The t-test has ``min(n_treated, n_controls) - 1`` degrees
    of freedom. Effects at negative offsets indicate pre-trends.

    The panel must have one row per entity and period. A unit is included where both compared periods have a value,
    and a cohort only where it has a control. Offsets with no such cohort are omitted. Test results are null if either
    group has a single unit or the variance is zero. Duplicate and subsequent events for a unit are ignored.
    """
    first_events = events.groupBy(F.col(entity).alias("unit")).agg(
        F.min(period).alias("start")
    )
    observations = unpivot_metrics(panel, [entity, period], outcomes).dropna()
    history = F.map_from_entries(F.collect_list(F.struct(period, "value"))).alias(
        "history"
    )
    series = observations.groupBy(F.col(entity).alias("unit"), "metric").agg(history)
    changes = _changes_from_base_period(
        materialize(series.join(first_events, "unit", "left")), max_offset
    )

    # Cohort effects are small enough to broadcast: at most one row per outcome, offset and period.
    joined = changes.join(
        F.broadcast(materialize(_cohort_effects(changes))),
        ["metric", "offset", "cohort"],
    )
    is_treated = F.col("treated")
    detrended = F.col("change") - F.col("trend")
    influence = F.when(is_treated, detrended - F.col("effect")).otherwise(
        -detrended * F.col("treated_per_control")
    )
    group_keys = ["metric", "offset", "n_treated", "effect"]
    unit_stats = joined.groupBy(*group_keys, "unit").agg(
        F.sum(influence).alias("pull"),
        F.bool_or(~is_treated).alias("is_control"),
        F.max("size").alias("size"),
    )
    std_error = F.sqrt(F.sum(F.col("pull") ** 2)) / F.col("n_treated")
    effects = unit_stats.groupBy(*group_keys).agg(
        F.count_if("is_control").alias("n_controls"),
        F.when(std_error > _ROUNDING_TOLERANCE * F.max("size"), std_error).alias(
            "error"
        ),
    )

    dof = F.least("n_treated", "n_controls") - 1
    is_testable = (dof > 0) & F.isnotnull("error")
    effects = effects.withColumns(
        {
            "std_error": F.when(is_testable, F.col("error")),
            "degrees": F.when(is_testable, dof),
        }
    )
    output_columns = (
        "metric",
        "offset",
        "n_treated",
        "n_controls",
        "effect",
        "std_error",
        "ci_low",
        "ci_high",
        "p_value",
    )
    return with_student_test(effects, "effect", "std_error", "degrees").select(
        *output_columns
    )


def _changes_from_base_period(series: DataFrame, max_offset: int) -> DataFrame:
    """Compute the ``change`` from each cohort's base period to each offset, for ``treated`` and control units.

    Cohorts are derived from each unit's own history, which avoids a join and yields at most ``2 * max_offset`` rows
    per value.
    """
    offsets = [
        offset for offset in range(-max_offset, max_offset + 1) if offset != BASE_OFFSET
    ]
    cohort = F.col("cohort")
    offset = F.col("offset")
    start = F.col("start")
    base = F.col("base")
    offset_value = F.try_element_at("history", cohort + offset)
    is_treated = start.eqNullSafe(cohort)
    is_control = start.isNull() | (start > F.greatest(cohort, cohort + offset))
    measures = {
        "treated": is_treated,
        "change": offset_value - base,
        "size": F.abs(offset_value) + F.abs(base),
    }
    return (
        series.select("*", F.explode("history").alias("base_period", "base"))
        .withColumns(
            {
                "cohort": F.col("base_period") - BASE_OFFSET,
                "offset": F.explode(F.lit(offsets)),
            }
        )
        .filter((is_treated | is_control) & offset_value.isNotNull())
        .withColumns(measures)
        .select("unit", "metric", "offset", "cohort", *measures)
    )


def _cohort_effects(changes: DataFrame) -> DataFrame:
    """Compute the control ``trend`` per outcome, offset and cohort, and the ``effect`` pooled across cohorts."""
    is_treated = F.col("treated")
    change = F.col("change")
    cohort_size = F.col("own")
    cohort_stats = changes.groupBy("metric", "offset", "cohort").agg(
        F.count_if(is_treated).alias("own"),
        F.count_if(~is_treated).alias("others"),
        exact_mean(F.when(is_treated, change)).alias("moved"),
        exact_mean(F.when(~is_treated, change)).alias("trend"),
    )
    window = Window.partitionBy("metric", "offset")
    return cohort_stats.filter((cohort_size > 0) & (F.col("others") > 0)).select(
        "metric",
        "offset",
        "cohort",
        "trend",
        (cohort_size / F.col("others")).alias("treated_per_control"),
        F.sum(cohort_size).over(window).alias("n_treated"),
        (
            F.sum(cohort_size * (F.col("moved") - F.col("trend"))).over(window)
            / F.sum(cohort_size).over(window)
        ).alias("effect"),
    )
