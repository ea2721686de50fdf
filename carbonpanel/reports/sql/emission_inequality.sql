-- uses: feeds
WITH people AS (
    SELECT country, year, total, population, total / population AS per_head,
           sum(total) OVER (PARTITION BY year) AS all_total,
           sum(population) OVER (PARTITION BY year) AS all_population,
           sum(total) OVER (PARTITION BY year ORDER BY total / population, country) AS total_so_far
    FROM totals JOIN indicator_years USING (country, year)
    WHERE total > 0 AND population > 0
)
-- The Gini index is one minus twice the area under the Lorenz curve.
SELECT year, count(*) AS n_countries, sum(total) / sum(population) AS world_per_head,
       1 - sum(population / all_population * (2 * total_so_far - total) / all_total) AS gini,
       sum(total / all_total * ln(per_head * all_population / all_total)) AS theil
FROM people
GROUP BY year
