SELECT CAST(grouping(country, week, is_internship, is_remote) AS INTEGER) AS level,
       country, week, is_internship, is_remote, count(*) AS job_count, count(DISTINCT company) AS companies
FROM (SELECT *, CAST(date_trunc('week', posted_date) AS DATE) AS week FROM stored_jobs)
GROUP BY CUBE (country, week, is_internship, is_remote)
HAVING count(*) > 0
