WITH
{{jobs}}
SELECT
    CAST(row_number() OVER (ORDER BY applicants, posted_date DESC NULLS LAST, ingest_seq) AS INTEGER) AS position,
    title, company, city, country, posted_date, is_internship, is_remote, applicant_count, url
FROM jobs
WHERE applicants <= 50
ORDER BY position
LIMIT 15
