-- builds on: usable_articles, area_tone_index
WITH RECURSIVE points AS (
    SELECT stname, year, quarter, news_count AS w, tone_mean AS x,
           row_number() OVER (PARTITION BY stname ORDER BY year, quarter) AS i,
           2 * (SELECT var_pop(tone) FROM usable_articles) * ln(sum(news_count) OVER (PARTITION BY stname)) AS penalty
    FROM area_tone_index WHERE quarter > 0
), segments AS (
    SELECT stname, a.i - 1 AS opening, b.i AS closing, a.year, a.quarter,
           sum(b.w * b.x) OVER so_far / sum(b.w) OVER so_far AS level,
           a.penalty + sum(b.w * b.x * b.x) OVER so_far - level * sum(b.w * b.x) OVER so_far AS cost
    FROM points a JOIN points b USING (stname) WHERE a.i <= b.i
    WINDOW so_far AS (PARTITION BY stname, a.i ORDER BY b.i)
), endings AS (
    SELECT stname, closing, list(cost ORDER BY opening) AS costs FROM segments GROUP BY ALL
), search AS (
    SELECT stname, [{'cost': 0::DOUBLE, 'size': 0, 'bounds': [0::BIGINT]}] AS best FROM points WHERE i = 1
    UNION ALL
    SELECT stname, best || [list_min(list_transform(best, lambda b, n: {
        'cost': b.cost + costs[n], 'size': b.size + 1, 'bounds': b.bounds || [closing]
    }))]
    FROM search JOIN endings USING (stname) WHERE closing = len(best)
), chosen AS (
    SELECT stname, unnest(bounds[:-2]) AS opening, unnest(bounds[2:]) AS closing
    FROM (SELECT stname, arg_max(best[-1].bounds, len(best)) AS bounds FROM search GROUP BY stname)
)
SELECT stname, year, quarter, lag(level) OVER (PARTITION BY stname ORDER BY opening) AS level_before,
       level AS level_after
FROM chosen JOIN segments USING (stname, opening, closing)
QUALIFY level_before IS NOT NULL
