WITH
spans AS (
    SELECT CAST(min(fetched_at) AS DATE) AS first_day, CAST(max(fetched_at) AS DATE) AS last_day
    FROM raw_postings WHERE job_id <> '' GROUP BY job_id
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY)) AS DATE) AS date FROM spans
)
SELECT date, count(*) FILTER (first_day = date) AS opened, count(*) FILTER (last_day = date) AS last_seen,
       count(first_day) AS open_postings
FROM calendar LEFT JOIN spans ON date BETWEEN first_day AND last_day
GROUP BY date
ORDER BY date
