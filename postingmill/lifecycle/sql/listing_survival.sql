WITH
{{records}},
lifetimes AS (
    SELECT
        first(is_internship ORDER BY ingest_seq) AS is_internship,
        CAST(CAST(max(fetched_at) AS DATE) - CAST(min(fetched_at) AS DATE) + 1 AS INTEGER) AS days_listed,
        max(fetched_at) + INTERVAL 7 DAY >= (SELECT max(fetched_at) FROM records) AS is_open
    FROM records
    WHERE job_id <> ''
    GROUP BY job_id
),
outcomes AS (
    SELECT is_internship, days_listed, count(*) FILTER (NOT is_open) AS closed, count(*) FILTER (is_open) AS still_open,
           CAST(sum(count(*)) OVER (PARTITION BY is_internship ORDER BY days_listed DESC) AS BIGINT) AS at_risk
    FROM lifetimes
    GROUP BY is_internship, days_listed
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY is_internship ORDER BY days_listed) AS surviving
FROM outcomes
