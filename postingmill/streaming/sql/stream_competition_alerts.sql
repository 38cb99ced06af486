WITH
{{records}},
accepted AS (
    SELECT * FROM records WHERE job_id <> '' AND applicants IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY job_id ORDER BY ingest_seq)
)
SELECT ingest_seq, job_id, fetched_at,
       lag(applicants) OVER (PARTITION BY job_id ORDER BY ingest_seq) AS previous_applicants, applicants
FROM accepted
QUALIFY previous_applicants <= 50 AND applicants > 50
