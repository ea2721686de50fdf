-- uses: feeds
WITH releases AS (
    SELECT country, year, metric, arg_min(value, seq) AS earliest, arg_max(value, seq) AS latest
    FROM observations
    GROUP BY ALL
),
revisions AS (
    SELECT *, CASE WHEN latest <> earliest THEN 200 * (latest - earliest) / (abs(latest) + abs(earliest)) END AS size
    FROM releases
)
SELECT metric, year, count(*) AS n_figures,
       count(*) FILTER (latest > earliest) AS n_raised, count(*) FILTER (latest < earliest) AS n_lowered,
       avg(size) AS mean_revision_percent, avg(abs(size)) AS mean_size_percent,
       sum(sign(size)) / sqrt(count(size)) AS bias_score
FROM revisions
GROUP BY ALL
