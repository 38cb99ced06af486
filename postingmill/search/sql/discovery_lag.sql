WITH
{{records}},
found AS (
    SELECT search_id, CAST(floor((epoch_us(fetched_at) - epoch_us(posted_date)) / 1e6) AS BIGINT) AS seconds
    FROM records JOIN scrape_runs USING (run_id)
    WHERE job_id <> ''
    QUALIFY row_number() OVER (PARTITION BY search_id, job_id ORDER BY fetched_at, ingest_seq) = 1
)
SELECT search_id, n AS postings, lags[(n + 1) // 2] AS median_seconds, lags[(9 * n + 9) // 10] AS p90_seconds
FROM (
    SELECT search_id, count(*) AS n, list_sort(list(seconds)) AS lags FROM found WHERE seconds >= 0 GROUP BY search_id
)
