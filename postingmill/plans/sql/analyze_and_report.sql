SELECT 'country' AS analysis, country AS name, count(*) AS job_count FROM stored_jobs GROUP BY country
UNION ALL
(
    SELECT 'company', company, count(*) FROM stored_jobs GROUP BY company
    ORDER BY count(*) DESC, company DESC NULLS LAST LIMIT 10
)
UNION ALL BY NAME
SELECT
    'remote' AS analysis,
    count(*) AS job_count,
    CAST(sum(CAST(is_remote AS INTEGER)) AS BIGINT) AS remote_count,
    job_count - remote_count AS onsite_count,
    (2000 * remote_count + job_count) // nullif(2 * job_count, 0) / 10 AS remote_percentage
FROM stored_jobs
