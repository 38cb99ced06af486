-- Every fetched record with the values that cleaning derives from it.
records AS (
    SELECT
        *,
        job_title AS title,
        job_url AS url,
        string_split(nullif(location, ''), ', ')[1] AS city,
        string_split(nullif(location, ''), ', ')[-1] AS country,
        CASE WHEN regexp_full_match(
            posted_at, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)? *'
        ) THEN try_cast(regexp_extract(posted_at, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') AS TIMESTAMP)
        END AS posted_date,
        job_insights[1] AS employment_type,
        coalesce(regexp_matches(lower(job_title), 'intern|praktikum|praktikant'), false) AS is_internship,
        contains(lower(concat(location, ' ', work_type)), 'remote') AS is_remote,
        try_cast(regexp_extract(replace(applicant_count, ',', ''), '[0-9]+') AS INTEGER) AS applicants,
        CAST(date_trunc('week', fetched_at) AS DATE) AS week
    FROM raw_postings
)
