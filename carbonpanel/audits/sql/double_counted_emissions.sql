WITH everything AS (
    SELECT country, year, count(*) AS n, sum(total) FILTER (isfinite(total)) AS total FROM emission_rows GROUP BY ALL
),
once AS (
    SELECT country, year, count(*) AS n, sum(total) FILTER (isfinite(total)) AS total
    FROM (SELECT DISTINCT * FROM emission_rows)
    GROUP BY ALL
)
SELECT e.country, e.year, e.n AS n_rows, e.n - o.n AS n_extra, e.total AS total_all, o.total AS total_once
FROM everything e JOIN once o ON e.country IS NOT DISTINCT FROM o.country AND e.year = o.year
WHERE e.n > o.n
