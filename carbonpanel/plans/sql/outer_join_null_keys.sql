WITH indicators AS (
    SELECT country, year, arg_max(value, seq) FILTER (metric = 'SP.POP.TOTL' AND isfinite(value)) AS sp_pop_totl,
           max(fetched_at) AS fetched_at_wb
    FROM indicator_obs
    GROUP BY ALL
),
emissions AS (
    SELECT country, year, sum(total) FILTER (isfinite(total)) AS total, max(fetched_at) AS fetched_at_ct
    FROM emission_rows
    GROUP BY ALL
)
SELECT coalesce(i.country, e.country) AS country, coalesce(i.year, e.year) AS year,
       sp_pop_totl, fetched_at_wb, total, fetched_at_ct
FROM indicators i FULL JOIN emissions e ON i.country IS NOT DISTINCT FROM e.country AND i.year = e.year
