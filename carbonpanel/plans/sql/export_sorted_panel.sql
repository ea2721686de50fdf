-- uses: feeds
WITH panel AS (
    SELECT coalesce(i.country, e.country) AS country, coalesce(i.year, e.year) AS year,
           population AS sp_pop_totl, income AS ny_gdp_pcap_cd, total, energy
    FROM indicator_years i FULL JOIN emission_years e ON i.country IS NOT DISTINCT FROM e.country AND i.year = e.year
)
SELECT row_number() OVER (ORDER BY country NULLS LAST, year) AS row_no, * FROM panel
