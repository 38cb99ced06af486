SELECT country, count(*) AS job_count, count(*) FILTER (is_internship) AS internships,
       count(*) FILTER (is_remote) AS remote_jobs
FROM stored_jobs
GROUP BY country
ORDER BY job_count DESC, country DESC NULLS LAST
