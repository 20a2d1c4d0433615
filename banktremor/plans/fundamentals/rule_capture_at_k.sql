-- builds on: rule_rankings, labeled_panel
WITH totals AS (
    SELECT year, sum(bad_year)::BIGINT AS total_bad, sum(severity) AS total_severity
    FROM labeled_panel GROUP BY year
)
SELECT policy, year, k, count(*) AS n_picked, sum(bad_year)::BIGINT AS hits, total_bad,
       hits / nullif(total_bad, 0) AS recall, sum(coalesce(severity, 0)) AS captured_severity,
       captured_severity / nullif(total_severity, 0) AS severity_share
FROM (SELECT *, unnest([5, 10, 100, 1000]) AS k FROM rule_rankings) JOIN totals USING (year)
WHERE rank_no <= k
GROUP BY policy, year, k, total_bad, total_severity
