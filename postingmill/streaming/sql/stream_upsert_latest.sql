SELECT
    job_id,
    last(job_title ORDER BY fetched_at, ingest_seq) AS title,
    last(company ORDER BY fetched_at, ingest_seq) AS company,
    last(location ORDER BY fetched_at, ingest_seq) AS location,
    last(applicant_count ORDER BY fetched_at, ingest_seq) FILTER (applicant_count IS NOT NULL) AS applicant_count,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    count(*) AS records
FROM raw_postings
WHERE job_id <> ''
GROUP BY job_id
