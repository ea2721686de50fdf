-- uses: feeds
WITH steps AS (
    SELECT b.country, b.year, b.total - a.total AS change,
           CASE WHEN change = 0 THEN b.total ELSE change / ln(b.total / a.total) END AS weight,
           b.population / a.population AS population_ratio, b.income / a.income AS income_ratio,
           (b.total / (b.population * b.income)) / (a.total / (a.population * a.income)) AS intensity_ratio
    FROM economies a JOIN economies b ON a.country = b.country AND a.year = b.year - 1
)
SELECT country, year, change, weight * ln(population_ratio) AS population_effect,
       weight * ln(income_ratio) AS income_effect, weight * ln(intensity_ratio) AS intensity_effect
FROM steps
