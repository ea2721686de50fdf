-- uses: feeds
WITH points AS (
    SELECT country, ln(population) AS x, ln(income) AS y, total / population AS per_head
    FROM economies
    QUALIFY year = max(year) OVER (PARTITION BY country)
),
-- Brute force, which suits the size of test data only.
distances AS (
    SELECT a.country, b.country AS peer, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance,
           a.per_head / b.per_head AS per_head_ratio
    FROM points a JOIN points b ON a.country <> b.country
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY distance, peer) AS place,
       peer, distance, per_head_ratio
FROM distances
QUALIFY place <= 5
