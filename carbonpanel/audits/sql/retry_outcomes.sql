-- uses: responses
WITH RECURSIVE ordered AS (
    SELECT source, status, reason IS NULL AS usable, coalesce(status IN (429, 500, 502, 503, 504), true) AS retryable,
           dense_rank() OVER (ORDER BY run_id, source, year, request_key) AS asked,
           row_number() OVER (PARTITION BY run_id, source, year, request_key ORDER BY fetched_at, request_seq) AS place
    FROM responses
),
walked AS (
    SELECT *, 1 AS attempt FROM ordered WHERE place = 1
    UNION ALL
    SELECT ordered.*, CASE WHEN walked.retryable AND walked.attempt < 4 THEN walked.attempt + 1 ELSE 1 END
    FROM walked JOIN ordered ON ordered.asked = walked.asked AND ordered.place = walked.place + 1
),
requests AS (
    SELECT source, first(status ORDER BY place) AS first_status, max(attempt) AS attempts,
           last(usable ORDER BY place) AS succeeded, bool_or(attempt = 4 AND retryable) AS exhausted
    FROM walked
    GROUP BY source, asked, place - attempt
)
SELECT source, first_status, count(*) AS n_requests, sum(attempts)::BIGINT AS n_attempts, max(attempts) AS max_attempts,
       count(*) FILTER (succeeded AND attempts = 1) AS n_ok_1, count(*) FILTER (succeeded AND attempts = 2) AS n_ok_2,
       count(*) FILTER (succeeded AND attempts = 3) AS n_ok_3, count(*) FILTER (succeeded AND attempts = 4) AS n_ok_4,
       count(*) FILTER (NOT succeeded) AS n_never_ok, count(*) FILTER (exhausted) AS n_exhausted
FROM requests
GROUP BY ALL
