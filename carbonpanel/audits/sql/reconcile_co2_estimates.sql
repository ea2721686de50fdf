-- uses: feeds
WITH estimates AS (
    SELECT country, year, people.value * per_head.value AS estimated_co2
    FROM figures people JOIN figures per_head USING (country, year)
    WHERE people.metric = 'SP.POP.TOTL' AND per_head.metric = 'EN.ATM.CO2E.PC'
)
SELECT country, year, estimated_co2, co2 AS reported_co2, co2 / nullif(estimated_co2, 0) AS ratio,
       coalesce(co2, estimated_co2) AS best_co2
FROM estimates FULL JOIN emission_years USING (country, year)
WHERE country <> '' AND best_co2 IS NOT NULL
