-- The ten largest companies with their cities in order of first appearance.
top_companies AS (
    SELECT company, CAST(sum(postings) AS BIGINT) AS job_count, string_agg(city, ',' ORDER BY first_seq) AS locations
    FROM (SELECT company, city, count(*) AS postings, min(ingest_seq) AS first_seq FROM stored_jobs GROUP BY ALL)
    GROUP BY company
    ORDER BY job_count DESC, company DESC NULLS LAST
    LIMIT 10
)
