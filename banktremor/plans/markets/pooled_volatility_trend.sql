-- builds on: tone_volatility_pairs
-- The tails are integrated from the density on a logarithmic grid, and the critical value is found by Newton's method.
WITH RECURSIVE within_banks AS (
    SELECT signal, metric, ticker, dense_rank() OVER (PARTITION BY signal, metric ORDER BY trade_date) AS i,
           if(min(x) OVER bank < max(x) OVER bank, x - avg(x) OVER bank, 0) AS dx,
           if(min(y) OVER bank < max(y) OVER bank, y - avg(y) OVER bank, 0) AS dy
    FROM tone_volatility_pairs WHERE x + y IS NOT NULL
    WINDOW bank AS (PARTITION BY signal, metric, ticker)
), fitted AS (
    SELECT signal, metric, count(DISTINCT ticker) AS n_banks, max(i) AS n_days, count(*) AS n_pairs,
           nullif(sum(dx * dx), 0) AS spread, sum(dx * dy) / spread AS slope,
           n_days > 19 AND slope ** 2 * spread < 0.999999 ** 2 * sum(dy * dy) AS testable
    FROM within_banks GROUP BY signal, metric
), scores AS (
    SELECT signal, metric, i, sum((dy - slope * dx) * dx / spread) AS u,
           sum((dy - slope * dx) ** 2 / spread / (n_pairs - n_banks - 1)) AS naive
    FROM within_banks JOIN fitted USING (signal, metric) WHERE testable GROUP BY ALL
), errors AS (
    SELECT signal, metric, sqrt(sum(a.naive) FILTER (a.i = b.i)) AS naive_error, 1.5::DOUBLE * max(a.i) / 20 AS degrees,
           sqrt(sum(greatest(0, 1 - abs(a.i - b.i) / 20) * a.u * b.u)) AS std_error
    FROM scores a JOIN scores b USING (signal, metric) GROUP BY signal, metric
), steps AS (
    SELECT signal, metric, degrees, 0 AS step, abs(slope / std_error) AS t, 0::DOUBLE AS tails,
           2 * exp(lgamma((degrees + 1) / 2) - lgamma(degrees / 2)) / sqrt(pi() * degrees) AS peak
    FROM errors JOIN fitted USING (signal, metric)
    UNION ALL
    SELECT signal, metric, degrees, step + 1,
           if(step = 0, 1.9, t + (area - 0.05) / (peak * (1 + t * t / degrees) ** (-(degrees + 1) / 2))), area, peak
    FROM (
        SELECT *, peak * list_sum(list_transform(range(-240, 240),
            lambda u: exp(u / 8) * (1 + (t + exp(u / 8)) ** 2 / degrees) ** (-(degrees + 1) / 2))) / 8 AS area
        FROM steps WHERE step < 12
    )
), solved AS (
    SELECT signal, metric, greatest(max(tails) FILTER (step = 1), 1e-300) AS p_value, arg_max(t, step) AS critical
    FROM steps GROUP BY ALL
)
SELECT signal, metric, n_banks, n_days, n_pairs, slope, naive_error, std_error, degrees, p_value,
       slope - critical * std_error AS ci_low, slope + critical * std_error AS ci_high
FROM fitted LEFT JOIN errors USING (signal, metric) LEFT JOIN solved USING (signal, metric)
