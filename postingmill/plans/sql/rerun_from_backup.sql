WITH
{{records}},
{{postings}}
SELECT country, count(*) AS job_count, count(*) FILTER (is_internship) AS internships,
       count(*) FILTER (is_remote) AS remote_jobs
FROM postings
GROUP BY country
