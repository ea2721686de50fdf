-- uses: feeds
SELECT e.country, e.year, e.total, g.value AS gini, g.year AS gini_year,
       p.value AS poverty_gap, p.year AS poverty_gap_year
FROM emission_years e
ASOF LEFT JOIN (FROM figures WHERE metric = 'SI.POV.GINI') g ON e.country = g.country AND e.year >= g.year
ASOF LEFT JOIN (FROM figures WHERE metric = 'SI.POV.GAPS') p ON e.country = p.country AND e.year >= p.year
WHERE e.country <> ''
