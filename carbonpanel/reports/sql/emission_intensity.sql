-- uses: feeds
SELECT country, year, population, population * income AS gdp, total,
       total / nullif(population, 0) AS tonnes_per_head,
       total / nullif(gdp, 0) * 1000000 AS tonnes_per_million,
       energy / nullif(total, 0) * 100 AS energy_percent,
       (co2e_100yr - co2) / nullif(co2e_100yr, 0) * 100 AS non_co2_percent,
       co2e_20yr / nullif(co2e_100yr, 0) AS warming_ratio
FROM indicator_years JOIN emission_years USING (country, year)
WHERE country <> ''
