WITH
{{records}}
SELECT
    job_id,
    first(applicants ORDER BY fetched_at, ingest_seq) AS first_applicants,
    last(applicants ORDER BY fetched_at, ingest_seq) AS last_applicants,
    (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 86400e6 AS days,
    (last_applicants - first_applicants) / days AS per_day
FROM records
WHERE job_id <> '' AND applicants IS NOT NULL
GROUP BY job_id
HAVING days >= 1
