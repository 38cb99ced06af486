WITH RECURSIVE
names AS (
    SELECT company, count(ingest_seq) AS jobs
    FROM (SELECT company, ingest_seq FROM stored_jobs UNION ALL SELECT company, NULL FROM company_profiles)
    WHERE company IS NOT NULL
    GROUP BY company
),
sites AS (SELECT DISTINCT company, lower(website) AS site FROM company_profiles WHERE website <> ''),
reached (company, origin) AS (
    SELECT company, company FROM names
    UNION
    SELECT other.company, origin
    FROM (SELECT site, min(origin) AS origin FROM reached JOIN sites USING (company) GROUP BY site)
    JOIN sites AS other USING (site)
    WHERE origin < other.company
)
SELECT company, employer, count(*) OVER same AS name_count, CAST(sum(jobs) OVER same AS BIGINT) AS employer_job_count
FROM names JOIN (SELECT company, min(origin) AS employer FROM reached GROUP BY company) USING (company)
WINDOW same AS (PARTITION BY employer)
