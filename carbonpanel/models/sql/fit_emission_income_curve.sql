-- uses: feeds
WITH points AS (
    SELECT year, ln(income / 10000) AS x, ln(total / population) AS y
    FROM economies
    QUALIFY count(DISTINCT income) OVER (PARTITION BY year) >= 5
),
-- The curvature is the slope of y on the part of x squared that x does not explain.
bent AS (
    SELECT *, regr_slope(y, bend) OVER (PARTITION BY year) AS curvature
    FROM (SELECT *, x * x - x * regr_slope(x * x, x) OVER (PARTITION BY year) AS bend FROM points)
),
fits AS (
    SELECT year, count(*) AS n_countries,
           regr_intercept(y - curvature * x * x, x) AS b0, regr_slope(y - curvature * x * x, x) AS b1,
           max(curvature) AS b2, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) + regr_r2(y, bend) END AS r_squared
    FROM bent
    GROUP BY year
)
SELECT *, CASE WHEN b2 < 0 THEN -b1 / (2 * b2) END AS turning_x FROM fits
