WITH
{{records}},
{{postings}},
vacancies AS (
    SELECT *, list_transform([company, job_title, location], lambda part:
        trim(regexp_replace(lower(part), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')
    ) AS vacancy
    FROM postings
    WHERE job_id <> ''
)
SELECT
    job_id,
    first_value(job_id) OVER in_order AS original_job_id,
    CAST(row_number() OVER in_order - 1 AS INTEGER) AS repost_number,
    CAST(CAST(fetched_at AS DATE) - lag(CAST(fetched_at AS DATE)) OVER in_order AS INTEGER) AS days_since_previous
FROM vacancies
WHERE vacancy[1] <> '' AND vacancy[2] <> '' AND vacancy[3] <> ''
WINDOW in_order AS (PARTITION BY vacancy ORDER BY fetched_at, ingest_seq)
QUALIFY repost_number > 0
