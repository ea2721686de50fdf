-- uses: responses
SELECT *, energy / nullif(total, 0) * 100 AS energy_percent
FROM first_indicators JOIN first_emissions USING (country, year)
