WITH codes AS (
    SELECT 'indicator_obs' AS feed, country, count(*) AS n_rows FROM indicator_obs GROUP BY ALL
    UNION ALL
    SELECT 'emission_rows', country, count(*) FROM emission_rows GROUP BY ALL
)
SELECT feed, country, n_rows,
       coalesce(
           (SELECT r.country FROM countries r
            WHERE r.country = translate(trim(codes.country, ' '),
                                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
           (SELECT min(r.country) FROM countries r WHERE r.country_name = codes.country HAVING count(*) = 1)
       ) AS suggested
FROM codes ANTI JOIN countries USING (country)
