WITH
{{records}},
{{postings}},
profiles AS (
    SELECT * FROM company_profiles
    QUALIFY row_number() OVER (PARTITION BY company, fetched_at ORDER BY profile_seq DESC) = 1
)
SELECT
    industry,
    CASE
        WHEN employees IS NULL THEN 'unknown' WHEN employees < 50 THEN 'small' WHEN employees < 250 THEN 'medium'
        ELSE 'large'
    END AS size_band,
    count(*) AS job_count,
    count(*) FILTER (is_internship) AS internships,
    count(DISTINCT postings.company) AS companies
FROM postings
ASOF LEFT JOIN profiles ON postings.company = profiles.company AND postings.fetched_at >= profiles.fetched_at
GROUP BY ALL
