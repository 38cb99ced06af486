WITH
{{records}},
newest AS (
    SELECT * FROM records WHERE job_id <> ''
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, ingest_seq DESC) = 1
)
SELECT job_id, title, company, city, country, posted_date, employment_type, is_internship, is_remote,
       applicant_count, url, action
FROM (
    SELECT *, if(job_id IN (SELECT job_id FROM stored_jobs), 'updated', 'inserted') AS action FROM newest
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM stored_jobs ANTI JOIN newest USING (job_id)
)
