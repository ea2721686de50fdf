-- uses: responses
SELECT request_seq, source, year, status, reason, coalesce(status IN (429, 500, 502, 503, 504), true) AS retryable
FROM responses
WHERE reason IS NOT NULL
