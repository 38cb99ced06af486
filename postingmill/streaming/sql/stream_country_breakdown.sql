WITH
{{records}},
newest AS (
    SELECT * FROM records WHERE job_id <> ''
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, ingest_seq DESC) = 1
)
SELECT country, count(*) AS job_count, count(*) FILTER (is_internship) AS internships,
       count(*) FILTER (is_remote) AS remote_jobs
FROM newest
GROUP BY country
