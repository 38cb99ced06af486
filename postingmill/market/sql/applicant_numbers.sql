WITH
{{jobs}}
SELECT ingest_seq, job_id, applicant_count, applicants, raw_number FROM jobs
