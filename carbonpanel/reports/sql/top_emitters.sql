-- uses: feeds
SELECT year, measure, row_number() OVER ranking AS place, country, amount,
       amount / nullif(sum(amount) OVER world, 0) AS share,
       sum(amount) OVER ranking / nullif(sum(amount) OVER world, 0) AS cumulative_share
FROM emission_years UNPIVOT (amount FOR measure IN (co2, ch4, n2o, co2e_100yr, co2e_20yr, total, energy))
WHERE country <> ''
WINDOW world AS (PARTITION BY year, measure), ranking AS (PARTITION BY year, measure ORDER BY amount DESC, country)
QUALIFY place <= 10
