WITH
{{jobs}}
SELECT
    city,
    country,
    CAST(row_number() OVER (
        PARTITION BY city, country ORDER BY applicants, posted_date DESC NULLS LAST, ingest_seq
    ) AS INTEGER) AS position,
    job_id, title, company, posted_date, applicants, url
FROM jobs
WHERE is_internship AND city IS NOT NULL AND country IS NOT NULL AND applicants <= 50
QUALIFY position <= 15
