WITH pairs AS (
    SELECT year, unnest(['energy <= total', 'co2 <= co2e_100yr', 'co2e_100yr <= co2e_20yr']) AS rule,
           unnest([energy, co2, co2e_100yr]) AS part, unnest([total, co2e_100yr, co2e_20yr]) AS bound
    FROM emission_rows
),
gaps AS (SELECT *, CASE WHEN isfinite(part) AND isfinite(bound) AND bound >= 0 THEN part - bound END AS gap FROM pairs)
SELECT year, rule, count(gap) AS n_tested, count(*) FILTER (gap > 0) AS n_broken,
       coalesce(sum(gap) FILTER (gap > 0), 0) AS excess
FROM gaps
GROUP BY ALL
