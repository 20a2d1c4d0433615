-- builds on: area_tone_shifts, labeled_panel
WITH RECURSIVE starts AS (
    SELECT stname, min(year) AS first_shock FROM area_tone_shifts WHERE level_after < level_before GROUP BY stname
), results AS (
    SELECT stname, year, first_shock, unnest(['roa', 'severity', 'bad_year']) AS outcome,
           unnest([roa, severity, if(droa IS NULL, NULL, bad_year)]) AS y
    FROM labeled_panel LEFT JOIN starts USING (stname)
    WHERE stname IN (SELECT stname FROM area_tone_index)
), changes AS (
    SELECT stname, outcome, base.year + 1 AS cohort, (later.year - cohort)::INT AS year_offset,
           later.y - base.y AS change, abs(later.y) + abs(base.y) AS size,
           base.first_shock IS NOT DISTINCT FROM cohort AS shocked
    FROM results base JOIN results later USING (stname, outcome)
    WHERE year_offset IN (-3, -2, 0, 1, 2, 3) AND change IS NOT NULL
      AND (shocked OR base.first_shock IS NULL OR base.first_shock > greatest(cohort, later.year))
), compared AS (
    SELECT *, change - avg(change) FILTER (NOT shocked) OVER cell AS excess,
           count_if(shocked) OVER cell AS own, count_if(NOT shocked) OVER cell AS others
    FROM changes
    WINDOW cell AS (PARTITION BY outcome, year_offset, cohort)
    QUALIFY own > 0 AND others > 0
), pooled AS (
    SELECT outcome, year_offset, count(*) AS n_shocked, avg(excess) AS effect FROM compared WHERE shocked GROUP BY ALL
), areas AS (
    SELECT outcome, year_offset, n_shocked, effect, stname, bool_or(NOT shocked) AS is_control, max(size) AS size,
           sum(if(shocked, excess - effect, -excess * own / others) / n_shocked) AS influence
    FROM compared JOIN pooled USING (outcome, year_offset) GROUP BY ALL
), effects AS (
    SELECT outcome, year_offset, n_shocked, count(*) FILTER (is_control) AS n_controls, effect,
           least(n_shocked, n_controls) - 1 AS df, sqrt(sum(influence ** 2)) AS scatter,
           if(df > 0 AND scatter > 1e-12 * max(size), scatter, NULL) AS std_error
    FROM areas GROUP BY outcome, year_offset, n_shocked, effect
), steps AS (
    SELECT outcome, year_offset, df, 0 AS step, abs(effect / std_error) AS t, 0::DOUBLE AS tails,
           2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi() * df) AS peak
    FROM effects WHERE std_error IS NOT NULL
    UNION ALL
    SELECT outcome, year_offset, df, step + 1,
           if(step = 0, 1.9, t + (area - 0.05) / (peak * (1 + t * t / df) ** (-(df + 1) / 2))), area, peak
    FROM (
        SELECT *, peak * list_sum(list_transform(range(-240, 240),
            lambda u: exp(u / 8) * (1 + (t + exp(u / 8)) ** 2 / df) ** (-(df + 1) / 2))) / 8 AS area
        FROM steps WHERE step < 12
    )
), solved AS (
    SELECT outcome, year_offset, greatest(max(tails) FILTER (step = 1), 1e-300) AS p_value, arg_max(t, step) AS critical
    FROM steps GROUP BY ALL
)
SELECT outcome, year_offset, n_shocked, n_controls, effect, std_error,
       effect - critical * std_error AS ci_low, effect + critical * std_error AS ci_high, p_value
FROM effects LEFT JOIN solved USING (outcome, year_offset)
