SELECT title, company, city, country, posted_date, is_remote, applicant_count, url
FROM stored_jobs
WHERE is_internship
ORDER BY posted_date DESC NULLS LAST, ingest_seq
