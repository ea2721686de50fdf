-- uses: feeds
WITH ends AS (
    SELECT country, year, metric, arg_min(value, seq) AS first_value, arg_max(value, seq) AS latest_value,
           max(seq) AS latest_seq
    FROM observations
    GROUP BY ALL
)
SELECT *, (latest_value - first_value) / nullif(abs(first_value), 0) AS change_ratio
FROM ends
WHERE abs(latest_value - first_value) > 0.1::DOUBLE * abs(first_value)
