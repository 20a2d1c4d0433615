-- builds on: dispersion_volatility_fit
-- The tails are integrated from the normal density on a logarithmic grid.
WITH scores AS (
    SELECT ticker, signal, metric, row_number() OVER (line ORDER BY trade_date) AS i,
           (y - intercept - slope * x) * (x - avg(x) OVER line) / (n_days * var_pop(x) OVER line) AS u
    FROM tone_volatility_pairs JOIN dispersion_volatility_fit USING (ticker, signal, metric)
    WHERE x + y IS NOT NULL AND abs(correlation) <= 0.999999
    WINDOW line AS (PARTITION BY ticker, signal, metric)
), errors AS (
    SELECT ticker, signal, metric, sqrt(sum(greatest(0, 1 - abs(a.i - b.i) / 20) * a.u * b.u)) AS std_error
    FROM scores a JOIN scores b USING (ticker, signal, metric)
    GROUP BY ALL
), tests AS (
    SELECT ticker, signal, metric, n_days, slope, std_error, slope / std_error AS t_value,
           slope - 1.96 * std_error AS ci_low, slope + 1.96 * std_error AS ci_high
    FROM dispersion_volatility_fit LEFT JOIN errors USING (ticker, signal, metric)
), tails AS (
    SELECT *, CASE WHEN t_value IS NOT NULL THEN greatest(1e-300, sqrt(2 / pi()) / 8 * list_sum(
        list_transform(range(-240, 40), lambda u: exp(u / 8 - (abs(t_value) + exp(u / 8)) ** 2 / 2)))) END AS p_value
    FROM tests
), ranked AS (
    SELECT *, p_value * count(p_value) OVER kin / row_number() OVER (kin ORDER BY p_value NULLS LAST) AS rate
    FROM tails WINDOW kin AS (PARTITION BY signal, metric)
)
SELECT * EXCLUDE (rate), min(rate) OVER (PARTITION BY signal, metric ORDER BY p_value DESC NULLS FIRST) AS q_value
FROM ranked
