SELECT employment_type, count(*) AS job_count, count(DISTINCT company) AS companies, max(posted_date) AS newest
FROM stored_jobs
WHERE country = 'Germany'
GROUP BY employment_type
