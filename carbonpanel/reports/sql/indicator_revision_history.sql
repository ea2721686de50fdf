-- uses: feeds
WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY country, year, metric ORDER BY seq) AS starts
    FROM observations
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY country, year, metric ORDER BY seq))::INTEGER AS version
    FROM marked
)
SELECT country, year, metric, version, arg_min(value, seq) AS value, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY country, year, metric ORDER BY version) AS to_seq,
       arg_min(fetched_at, seq) AS fetched_at, count(*) AS n_obs
FROM numbered
GROUP BY country, year, metric, version
