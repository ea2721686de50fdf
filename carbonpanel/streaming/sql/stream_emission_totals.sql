WITH sums AS (
    SELECT country, year, count(*) AS n_rows,
           sum(co2) FILTER (isfinite(co2)) AS co2,
           sum(ch4) FILTER (isfinite(ch4)) AS ch4,
           sum(n2o) FILTER (isfinite(n2o)) AS n2o,
           sum(co2e_100yr) FILTER (isfinite(co2e_100yr)) AS co2e_100yr,
           sum(co2e_20yr) FILTER (isfinite(co2e_20yr)) AS co2e_20yr,
           sum(total) FILTER (isfinite(total)) AS total,
           sum(energy) FILTER (isfinite(energy)) AS energy
    FROM emission_rows
    GROUP BY ALL
)
SELECT *, energy / nullif(total, 0) * 100 AS energy_percent FROM sums
