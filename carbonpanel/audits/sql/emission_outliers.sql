-- uses: feeds
WITH medians AS (SELECT country, median(total) AS median_total FROM totals GROUP BY country HAVING count(*) >= 5),
spreads AS (
    SELECT country, median_total, median(abs(total - median_total)) AS mad
    FROM totals JOIN medians USING (country)
    GROUP BY ALL
)
SELECT country, year, total, median_total, mad, 0.6745 * (total - median_total) / nullif(mad, 0) AS score
FROM totals JOIN spreads USING (country)
WHERE abs(score) > 3.5 OR mad = 0 AND total <> median_total
