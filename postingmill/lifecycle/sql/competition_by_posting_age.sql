WITH
{{records}},
readings AS (
    SELECT applicants, CAST(floor((epoch_us(fetched_at) - epoch_us(posted_date)) / 86400e6) AS INTEGER) AS age_days
    FROM records
    WHERE job_id <> '' AND applicants IS NOT NULL AND age_days BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY job_id, age_days ORDER BY ingest_seq) = 1
)
SELECT age_days, count(*) AS postings, avg(applicants) AS avg_applicants,
       count(*) FILTER (applicants <= 50) / count(*) AS low_share
FROM readings
GROUP BY age_days
