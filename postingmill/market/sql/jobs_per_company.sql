SELECT company, count(*) AS job_count FROM stored_jobs GROUP BY company
ORDER BY job_count DESC, company DESC NULLS LAST
LIMIT 10
