WITH
{{records}}
SELECT ingest_seq, run_id, job_id, concat_ws(
    ',',
    CASE WHEN coalesce(job_id, '') = '' THEN 'missing_id' END,
    CASE WHEN job_id <> '' AND ingest_seq > min(ingest_seq) OVER (PARTITION BY run_id, job_id) THEN 'repeated_id' END,
    CASE WHEN coalesce(job_title, '') = '' THEN 'missing_title' END,
    CASE WHEN posted_at IS NOT NULL AND posted_date IS NULL THEN 'bad_date' END,
    CASE WHEN NOT regexp_matches(applicant_count, '[0-9]') THEN 'bad_applicants' END
) AS reasons
FROM records
QUALIFY reasons <> ''
