-- uses: feeds
WITH extremes AS (
    SELECT country, first(year ORDER BY total DESC, year) AS peak_year, max(total) AS peak_total,
           max(year) AS latest_year, arg_max(total, year) AS latest_total
    FROM totals
    GROUP BY country
),
falls AS (
    SELECT t.country, t.year, t.year - row_number() OVER (PARTITION BY t.country ORDER BY t.year) AS run
    FROM totals t JOIN totals earlier ON t.country = earlier.country AND earlier.year = t.year - 1
    WHERE earlier.total > t.total
),
longest AS (
    SELECT country, count(*) AS n_years, max(year) AS end_year
    FROM falls
    GROUP BY country, run
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, max(year) DESC) = 1
)
SELECT extremes.*,
       CASE WHEN peak_total > 0 THEN (peak_total - latest_total) / peak_total * 100 END AS below_peak_percent,
       coalesce(n_years, 0) AS decline_years, end_year AS decline_end_year
FROM extremes LEFT JOIN longest USING (country)
