-- uses: feeds
SELECT country, year, metric, count(*) AS n_obs, arg_min(value, seq) AS first_value, arg_max(value, seq) AS last_value,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM observations
GROUP BY ALL
HAVING count(DISTINCT value) > 1
