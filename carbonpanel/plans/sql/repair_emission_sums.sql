WITH reports AS (SELECT *, count(*) AS n_copies FROM emission_rows GROUP BY ALL),
recoded AS (
    SELECT * EXCLUDE (country), country AS sent,
           coalesce(
               (SELECT r.country FROM countries r WHERE r.country = reports.country),
               (SELECT r.country FROM countries r
                WHERE r.country = translate(trim(reports.country, ' '),
                                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
               (SELECT min(r.country) FROM countries r WHERE r.country_name = reports.country HAVING count(*) = 1),
               reports.country
           ) AS country
    FROM reports
),
sums AS (
    SELECT country, sent, year,
           sum(co2) FILTER (isfinite(co2)) AS co2,
           sum(ch4) FILTER (isfinite(ch4)) AS ch4,
           sum(n2o) FILTER (isfinite(n2o)) AS n2o,
           sum(co2e_100yr) FILTER (isfinite(co2e_100yr)) AS co2e_100yr,
           sum(co2e_20yr) FILTER (isfinite(co2e_20yr)) AS co2e_20yr,
           sum(total) FILTER (isfinite(total)) AS total,
           sum(energy) FILTER (isfinite(energy)) AS energy,
           count(*) AS n_reports,
           (sum(n_copies) - count(*))::BIGINT AS n_copies_dropped,
           count(*) FILTER (sent <> country) AS n_recoded
    FROM recoded
    GROUP BY ALL
),
years AS (SELECT country, year, sum(total) AS level FROM sums WHERE country <> '' GROUP BY ALL HAVING level > 0),
usual AS (
    SELECT country, year,
           coalesce(median(level) OVER (along ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
                    lead(level) OVER along) AS earlier,
           coalesce(median(level) OVER (along ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING),
                    lag(level) OVER along) AS later
    FROM years
    WINDOW along AS (PARTITION BY country ORDER BY year)
    QUALIFY count(*) OVER (PARTITION BY country) >= 5
),
suspected AS (
    SELECT *, CASE WHEN total > 30 * greatest(earlier, later) THEN 1000 ELSE 1 END AS likely_unit
    FROM sums LEFT JOIN usual USING (country, year)
),
judged AS (
    SELECT *,
           CASE WHEN sum(total / likely_unit) OVER (PARTITION BY country, year)
                     BETWEEN least(earlier, later) / 3 AND greatest(earlier, later) * 3
                THEN likely_unit ELSE 1 END AS unit
    FROM suspected
)
SELECT country, year, sum(co2 / unit) AS co2, sum(ch4 / unit) AS ch4, sum(n2o / unit) AS n2o,
       sum(co2e_100yr / unit) AS co2e_100yr, sum(co2e_20yr / unit) AS co2e_20yr, sum(total / unit) AS total,
       sum(energy / unit) AS energy, sum(n_reports)::BIGINT AS n_reports,
       sum(n_copies_dropped)::BIGINT AS n_copies_dropped, sum(n_recoded)::BIGINT AS n_recoded, max(unit) > 1 AS rescaled
FROM judged
GROUP BY ALL
