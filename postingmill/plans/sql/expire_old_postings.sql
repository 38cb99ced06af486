SELECT ingest_seq, job_id, posted_date,
       if(posted_date < max(posted_date) OVER () - INTERVAL 30 DAY, 'archive', 'live') AS place
FROM stored_jobs
