SELECT
    CAST(date_trunc('week', fetched_at) AS DATE) AS week,
    field,
    count(*) AS records,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(DISTINCT value) AS distinct_values,
    CAST(max(length(value)) AS INTEGER) AS max_length
FROM raw_postings UNPIVOT INCLUDE NULLS (
    value FOR field IN (job_id, job_title, company, location, work_type, posted_at, applicant_count, job_url)
)
GROUP BY ALL
