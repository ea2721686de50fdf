-- uses: feeds
SELECT country, min(year) AS first_year, max(year) AS last_year,
       arg_max(population * income, year) / arg_min(population * income, year) AS gdp_ratio,
       arg_max(total, year) / arg_min(total, year) AS emission_ratio,
       CASE WHEN gdp_ratio <= 1 THEN 'no_growth' WHEN emission_ratio < 1 THEN 'absolute'
            WHEN emission_ratio < gdp_ratio THEN 'relative' ELSE 'coupled' END AS status
FROM economies
GROUP BY country
HAVING count(*) >= 2
