SELECT
    job_id,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    count(*) AS records,
    count(DISTINCT run_id) AS runs,
    CAST(CAST(last_seen AS DATE) - CAST(first_seen AS DATE) + 1 AS INTEGER) AS days_listed,
    last_seen + INTERVAL 7 DAY >= (SELECT max(fetched_at) FROM raw_postings) AS still_open
FROM raw_postings
WHERE job_id <> ''
GROUP BY job_id
