-- uses: feeds
SELECT country, year, population, income AS gdp_per_head, total, total / nullif(population, 0) AS tonnes_per_head
FROM totals JOIN indicator_years USING (country, year)
WHERE population IS NOT NULL
