-- uses: feeds
WITH variables AS (
    SELECT * FROM figures SEMI JOIN indicator_codes USING (metric)
    UNION ALL
    SELECT country, year, 'tonnes_per_head', total / population
    FROM totals JOIN indicator_years USING (country, year)
    WHERE population > 0
),
pairs AS (
    SELECT year, a.metric AS var_a, b.metric AS var_b, a.value AS x, b.value AS y
    FROM variables a JOIN variables b USING (country, year)
    WHERE a.metric < b.metric
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY year, var_a, var_b ORDER BY x)
               + (count(*) OVER (PARTITION BY year, var_a, var_b, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY year, var_a, var_b ORDER BY y)
               + (count(*) OVER (PARTITION BY year, var_a, var_b, y) - 1) / 2 AS rank_y
    FROM pairs
)
SELECT year, var_a, var_b, count(*) AS n_countries,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM ranked
GROUP BY year, var_a, var_b
HAVING count(*) >= 3
