SELECT job_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, last_seen + INTERVAL 14 DAY AS closed_at
FROM raw_postings
WHERE job_id <> ''
GROUP BY job_id
HAVING closed_at < (SELECT max(fetched_at) FROM raw_postings)
