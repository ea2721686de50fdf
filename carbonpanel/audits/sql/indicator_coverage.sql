-- uses: feeds
WITH register AS (SELECT country, coalesce(region, 'unknown') AS region FROM countries),
region_years AS (
    SELECT region, n_countries, unnest((SELECT list(DISTINCT year) FROM indicator_obs)) AS year
    FROM (SELECT region, count(*) AS n_countries FROM register GROUP BY region)
),
expected AS (SELECT *, unnest((SELECT list(metric) FROM indicator_codes)) AS metric FROM region_years),
reporting AS (
    SELECT region, year, metric, count(DISTINCT country) AS n
    FROM indicator_obs JOIN register USING (country)
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT region, year, metric, n_countries, coalesce(n, 0) AS n_reporting, coalesce(n, 0) / n_countries AS coverage
FROM expected LEFT JOIN reporting USING (region, year, metric)
