WITH
{{records}},
{{run_snapshots}}
SELECT search_id, run_id, job_id, title, company, city, country, posted_date, employment_type, is_internship,
       is_remote, applicant_count, url, ingest_seq
FROM run_snapshots
