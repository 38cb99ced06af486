WITH
{{records}},
{{postings}}
SELECT job_id, title, company, city, country, posted_date, employment_type, is_internship, is_remote,
       applicant_count, url, ingest_seq
FROM postings
