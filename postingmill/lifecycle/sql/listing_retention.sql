WITH
{{records}},
spans AS (SELECT min(week) AS cohort_week, max(week) AS last_week FROM records WHERE job_id <> '' GROUP BY job_id),
followed AS (
    SELECT *, CAST(unnest(generate_series(0, ((SELECT max(last_week) FROM spans) - cohort_week) // 7)) AS INTEGER)
        AS weeks_after
    FROM spans
)
SELECT
    cohort_week,
    weeks_after,
    count(*) AS cohort_size,
    count(*) FILTER (last_week >= cohort_week + 7 * weeks_after) AS still_listed,
    still_listed / cohort_size AS share
FROM followed
GROUP BY cohort_week, weeks_after
