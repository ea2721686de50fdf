-- uses: feeds
WITH offers AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(fetched_at))) AS batch
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY country, year, metric, batch ORDER BY seq DESC) = 1
),
writes AS (SELECT * FROM offers QUALIFY seq = max(seq) OVER (PARTITION BY country, year, metric ORDER BY batch))
SELECT country, year, metric, arg_max(value, seq) AS value, max(seq) AS seq, arg_max(fetched_at, seq) AS fetched_at,
       count(*) AS n_writes
FROM writes
GROUP BY ALL
