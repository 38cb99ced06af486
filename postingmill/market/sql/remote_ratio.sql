SELECT
    CAST(sum(CAST(is_remote AS INTEGER)) AS BIGINT) AS remote_count,
    count(*) - remote_count AS onsite_count,
    count(*) AS total,
    (2000 * remote_count + total) // nullif(2 * total, 0) / 10 AS remote_percentage
FROM stored_jobs
