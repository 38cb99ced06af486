SELECT DISTINCT ingest_seq, run_id, search_id, started_at, fetched_at, job_id
FROM raw_postings JOIN scrape_runs USING (run_id)
WHERE status = 'succeeded'
