SELECT city, country, count(*) AS job_count FROM stored_jobs GROUP BY city, country
ORDER BY job_count DESC, city DESC NULLS LAST, country DESC NULLS LAST
LIMIT 15
