-- uses: feeds
WITH placed AS (
    SELECT year, population, total,
           10 * coalesce(sum(population) OVER poorer, 0) / sum(population) OVER (PARTITION BY year) AS tenths_before,
           -- Rounding can make the people before a tiny last country seem to be all of them.
           least(10, 1 + floor(tenths_before)) AS decile
    FROM totals JOIN indicator_years USING (country, year)
    WHERE population > 0 AND income > 0
    WINDOW poorer AS (PARTITION BY year ORDER BY income, country ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT year, decile::INTEGER AS decile, count(*) AS n_countries, sum(population) AS population, sum(total) AS total,
       sum(total) / sum(population) AS tonnes_per_head,
       sum(total) / nullif(sum(sum(total)) OVER (PARTITION BY year), 0) AS emission_share
FROM placed
GROUP BY year, decile
