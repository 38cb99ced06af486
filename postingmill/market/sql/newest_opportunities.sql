WITH
{{jobs}}
SELECT
    CAST(row_number() OVER (ORDER BY posted_date DESC NULLS LAST, applicants NULLS FIRST, ingest_seq) AS INTEGER)
        AS position,
    title, company, city, country, posted_date, is_internship, is_remote, applicant_count, url
FROM jobs
ORDER BY position
LIMIT 20
