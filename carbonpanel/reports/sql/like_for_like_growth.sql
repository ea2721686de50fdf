-- uses: feeds
WITH pairs AS (
    SELECT country, year, now.total, earlier.total AS previous
    FROM totals AS now FULL JOIN (SELECT country, year + 1 AS year, total FROM totals) AS earlier USING (country, year)
)
SELECT coalesce(region, 'unknown') AS region, year,
       count(*) FILTER (total IS NOT NULL AND previous IS NOT NULL) AS n_continuing,
       count(*) FILTER (previous IS NULL) AS n_joined,
       count(*) FILTER (total IS NULL) AS n_left,
       coalesce(sum(total), 0) AS total,
       coalesce(sum(total - previous), 0) AS continuing_change,
       coalesce(sum(total) FILTER (previous IS NULL), 0) AS joined_total,
       coalesce(sum(previous) FILTER (total IS NULL), 0) AS left_total,
       sum(total - previous) / nullif(abs(sum(previous) FILTER (total IS NOT NULL)), 0) * 100 AS growth_percent
FROM pairs LEFT JOIN countries USING (country)
WHERE year IN (SELECT year FROM totals)
GROUP BY ALL
