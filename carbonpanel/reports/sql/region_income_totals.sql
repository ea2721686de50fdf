WITH labelled AS (
    SELECT emission_rows.*, coalesce(region, 'unknown') AS region, coalesce(income_level, 'unknown') AS income_level
    FROM emission_rows LEFT JOIN countries USING (country)
),
sums AS (
    SELECT year, region, income_level, count(DISTINCT country) AS n_countries,
           sum(co2) FILTER (isfinite(co2)) AS co2,
           sum(ch4) FILTER (isfinite(ch4)) AS ch4,
           sum(n2o) FILTER (isfinite(n2o)) AS n2o,
           sum(co2e_100yr) FILTER (isfinite(co2e_100yr)) AS co2e_100yr,
           sum(co2e_20yr) FILTER (isfinite(co2e_20yr)) AS co2e_20yr,
           sum(total) FILTER (isfinite(total)) AS total,
           sum(energy) FILTER (isfinite(energy)) AS energy
    FROM labelled
    GROUP BY year, CUBE (region, income_level)
)
SELECT *, energy / nullif(total, 0) * 100 AS energy_percent FROM sums
