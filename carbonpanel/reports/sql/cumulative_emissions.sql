-- uses: feeds
WITH to_date AS (
    SELECT t.country, y.year, max(t.total) FILTER (t.year = y.year) AS total, sum(t.total) AS cumulative_total
    FROM totals t JOIN (SELECT DISTINCT year FROM totals) y ON t.year <= y.year
    GROUP BY t.country, y.year
)
SELECT *, cumulative_total / nullif(sum(cumulative_total) OVER (PARTITION BY year), 0) AS cumulative_share FROM to_date
