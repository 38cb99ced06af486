SELECT lookup, ingest_seq, job_id, title, company, country, posted_date
FROM (
    SELECT 'country' AS lookup, * FROM stored_jobs WHERE country = 'Austria'
    UNION ALL
    SELECT 'date', * FROM stored_jobs WHERE posted_date >= (SELECT max(posted_date) FROM stored_jobs) - INTERVAL 7 DAY
    UNION ALL
    SELECT 'company', * FROM stored_jobs WHERE company = (
        SELECT company FROM stored_jobs WHERE company IS NOT NULL
        GROUP BY company ORDER BY count(*) DESC, company DESC LIMIT 1
    )
)
