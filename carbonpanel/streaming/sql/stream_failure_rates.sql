SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (status IS NULL OR status IN (429, 500, 502, 503, 504)) AS n_retryable,
       n_failed / n_requests AS failure_rate
FROM api_responses
GROUP BY source, hour_start
