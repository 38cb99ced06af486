SELECT CAST(posted_date AS DATE) AS date, count(*) AS posts FROM stored_jobs WHERE posted_date IS NOT NULL GROUP BY ALL
ORDER BY date
