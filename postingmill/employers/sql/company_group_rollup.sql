WITH RECURSIVE
owners AS (
    SELECT company AS name, nullif(last(parent_company ORDER BY fetched_at, profile_seq), '') AS owner
    FROM company_profiles GROUP BY company
),
hiring AS (SELECT company, count(*) AS job_count FROM stored_jobs WHERE company IS NOT NULL GROUP BY company),
walks (company, path, upcoming) AS (
    SELECT company, [company], owner FROM hiring LEFT JOIN owners ON name = company
    UNION ALL
    SELECT company, list_append(path, upcoming), owner
    FROM walks LEFT JOIN owners ON name = upcoming
    WHERE NOT list_contains(path, upcoming)
),
tops AS (
    SELECT company, path, if(upcoming IS NULL, path[-1], list_min(path[list_position(path, upcoming):])) AS top_owner
    FROM walks
    WHERE upcoming IS NULL OR list_contains(path, upcoming)
)
SELECT company, top_owner, CAST(list_position(path, top_owner) - 1 AS INTEGER) AS hops, job_count,
       CAST(sum(job_count) OVER (PARTITION BY top_owner) AS BIGINT) AS group_job_count
FROM hiring JOIN tops USING (company)
