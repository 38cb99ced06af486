SELECT
    country,
    CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, company DESC) AS INTEGER) AS position,
    company,
    count(*) AS job_count,
    count(*) FILTER (is_internship) AS internships,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM stored_jobs
WHERE company IS NOT NULL
GROUP BY country, company
QUALIFY position <= 10
