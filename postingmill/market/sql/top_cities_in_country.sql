SELECT city, count(*) AS job_count FROM stored_jobs WHERE country = 'Germany' GROUP BY city
ORDER BY job_count DESC, city DESC NULLS LAST
LIMIT 15
