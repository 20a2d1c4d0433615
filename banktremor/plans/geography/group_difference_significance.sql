-- builds on: area_mean_tests, division_mean_comparison
-- The tails are integrated from the density on a logarithmic grid, and the critical value is found by Newton's method.
WITH RECURSIVE tests AS (
    SELECT 'area' AS family, stname AS name_a, '(rest)' AS name_b, mean_severity - rest_mean AS difference,
           welch_t, welch_df, difference / welch_t AS divisor
    FROM area_mean_tests
    UNION ALL
    SELECT 'division', division_a, division_b, mean_a - mean_b, welch_t, welch_df, std_error
    FROM division_mean_comparison
), steps AS (
    SELECT welch_t, welch_df, 0 AS step, abs(welch_t) AS t, 0::DOUBLE AS tails,
           2 * exp(lgamma((welch_df + 1) / 2) - lgamma(welch_df / 2)) / sqrt(pi() * welch_df) AS peak
    FROM (SELECT DISTINCT welch_t, welch_df FROM tests WHERE welch_t IS NOT NULL)
    UNION ALL
    SELECT welch_t, welch_df, step + 1,
           if(step = 0, 1.9, t + (area - 0.05) / (peak * (1 + t * t / welch_df) ** (-(welch_df + 1) / 2))), area, peak
    FROM (
        SELECT *, peak * list_sum(list_transform(range(-240, 240),
            lambda u: exp(u / 8) * (1 + (t + exp(u / 8)) ** 2 / welch_df) ** (-(welch_df + 1) / 2))) / 8 AS area
        FROM steps WHERE step < 10
    )
), solved AS (
    SELECT welch_t, welch_df, greatest(max(tails) FILTER (step = 1), 1e-300) AS p_value, arg_max(t, step) AS critical
    FROM steps GROUP BY ALL
), ranked AS (
    SELECT *, p_value * count(p_value) OVER (PARTITION BY family)
              / row_number() OVER (PARTITION BY family ORDER BY p_value NULLS LAST) AS rate
    FROM tests LEFT JOIN solved USING (welch_t, welch_df)
)
SELECT family, name_a, name_b, difference, welch_t, welch_df,
       difference - critical * divisor AS ci_low, difference + critical * divisor AS ci_high, p_value,
       min(rate) OVER (PARTITION BY family ORDER BY p_value DESC NULLS FIRST) AS q_value,
       coalesce(q_value < 0.05, false) AS is_significant
FROM ranked
