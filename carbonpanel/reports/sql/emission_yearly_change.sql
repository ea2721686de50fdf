-- uses: feeds
SELECT t.country, t.year, t.total,
       max(near.total) FILTER (near.year = t.year - 1) AS previous_total,
       (t.total - previous_total) / nullif(abs(previous_total), 0) * 100 AS change_percent,
       avg(near.total) AS mean_5y, count(*) AS n_years_5y
FROM totals t JOIN totals near ON t.country = near.country AND near.year BETWEEN t.year - 4 AND t.year
GROUP BY t.country, t.year, t.total
