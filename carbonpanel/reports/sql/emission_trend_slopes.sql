-- uses: feeds
SELECT country, count(DISTINCT a.year) + 1 AS n_years, median((b.total - a.total) / (b.year - a.year)) AS slope,
       sum(sign(b.total - a.total))::BIGINT AS trend_score, trend_score / count(*) AS tau
FROM totals a JOIN totals b USING (country)
WHERE a.year < b.year
GROUP BY country
HAVING count(*) >= 3
