SELECT job_id, field, kept_value, count(*) AS differing_records, last(value ORDER BY ingest_seq) AS last_other_value
FROM (
    SELECT *, first_value(value) OVER (PARTITION BY job_id, field ORDER BY ingest_seq) AS kept_value
    FROM raw_postings UNPIVOT INCLUDE NULLS (
        value FOR field IN (job_title, company, location, work_type, posted_at, applicant_count, job_url)
    )
)
WHERE value IS DISTINCT FROM kept_value
GROUP BY ALL
