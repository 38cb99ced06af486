WITH
{{records}},
{{postings}},
gaps AS (
    SELECT company, posted_date,
           posted_date > lag(posted_date) OVER (PARTITION BY company ORDER BY posted_date) + INTERVAL 30 MINUTE AS opens
    FROM postings
    WHERE job_id <> '' AND company IS NOT NULL AND posted_date IS NOT NULL
)
SELECT company, min(posted_date) AS burst_start, max(posted_date) AS burst_end, count(*) AS postings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY company ORDER BY posted_date) AS burst FROM gaps)
GROUP BY company, burst
HAVING count(*) >= 3
