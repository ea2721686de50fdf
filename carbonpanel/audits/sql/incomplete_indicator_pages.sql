-- uses: responses
WITH paging AS (
    SELECT run_id, year, request_key,
           try_cast(document ->> '$[0].page' AS DOUBLE) AS page,
           try_cast(document ->> '$[0].pages' AS DOUBLE) AS pages,
           reason IS NULL AND page >= 1 AND pages >= 1 AND page = floor(page) AND pages = floor(pages) AS counted
    FROM responses
    WHERE source = 'indicators' AND year IS NOT NULL AND request_key IS NOT NULL
),
downloads AS (
    SELECT run_id, year, request_key, (max(pages) FILTER (counted))::INTEGER AS pages_expected,
           coalesce(list(DISTINCT page) FILTER (counted), []) AS seen
    FROM paging
    GROUP BY ALL
)
SELECT run_id, year, request_key, pages_expected,
       len([page FOR page IN seen IF page <= pages_expected]) AS pages_seen,
       list_min([page FOR page IN range(1, len(seen) + 2) IF NOT list_contains(seen, page)]) AS first_missing_page
FROM downloads
WHERE pages_expected IS NULL OR pages_expected > pages_seen
