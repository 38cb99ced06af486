SELECT country, count(*) AS job_count FROM stored_jobs GROUP BY country
ORDER BY job_count DESC, country DESC NULLS LAST
