-- uses: feeds
WITH points AS (
    SELECT country, year, population, income, value AS life, total / population AS per_head
    FROM economies JOIN figures USING (country, year)
    WHERE metric = 'SP.DYN.LE00.IN' AND value > 0
)
SELECT own.country, own.year, own.per_head, other.country AS benchmark, other.per_head AS benchmark_per_head,
       other.per_head / own.per_head AS efficiency, own.population * other.per_head AS attainable_total
FROM points own JOIN points other ON other.year = own.year AND other.income >= own.income AND other.life >= own.life
QUALIFY row_number() OVER (
    PARTITION BY own.country, own.year ORDER BY other.per_head, other.country <> own.country, other.country
) = 1
