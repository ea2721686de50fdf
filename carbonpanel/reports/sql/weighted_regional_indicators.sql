-- uses: feeds
WITH people AS (
    SELECT country, year, coalesce(region, 'unknown') AS region, population,
           sum(population) OVER (PARTITION BY coalesce(region, 'unknown'), year) AS everyone
    FROM indicator_years JOIN countries USING (country)
    WHERE population > 0
),
latest AS (
    SELECT country, year, metric, arg_max(value, seq) AS value FROM indicator_obs WHERE isfinite(value) GROUP BY ALL
)
SELECT region, year, metric, count(*) AS n_countries, sum(value * population) / sum(population) AS weighted_mean,
       sum(population) / max(everyone) AS population_covered
FROM people JOIN latest USING (country, year) SEMI JOIN indicator_codes USING (metric)
WHERE metric <> 'SP.POP.TOTL'
GROUP BY ALL
