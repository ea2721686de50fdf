-- uses: feeds
WITH calendar AS (
    SELECT country, metric, unnest(range(min(year), max(year) + 1)) AS year
    FROM figures SEMI JOIN indicator_codes USING (metric)
    GROUP BY country, metric
)
SELECT c.country, c.metric, c.year,
       CASE WHEN a.year = b.year THEN a.value
            ELSE a.value + (b.value - a.value) * (c.year - a.year) / (b.year - a.year) END AS value,
       greatest(b.year - a.year - 1, 0) AS gap_years
FROM calendar c
ASOF JOIN figures a ON c.country = a.country AND c.metric = a.metric AND c.year >= a.year
ASOF JOIN figures b ON c.country = b.country AND c.metric = b.metric AND c.year <= b.year
