WITH
changes AS (
    SELECT *, lag(state) OVER (PARTITION BY job_id ORDER BY fetched_at, ingest_seq) IS DISTINCT FROM state AS changed
    FROM (SELECT *, [job_title, company, location, work_type] AS state FROM raw_postings WHERE job_id <> '')
),
numbered AS (
    SELECT *, CAST(count_if(changed) OVER (PARTITION BY job_id ORDER BY fetched_at, ingest_seq) AS INTEGER) AS version
    FROM changes
)
SELECT
    job_id, version, job_title, company, location, work_type,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY job_id ORDER BY version) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY job_id, version, job_title, company, location, work_type
