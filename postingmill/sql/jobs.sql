-- The jobs table with its applicant numbers and title words.
jobs AS (
    SELECT
        *,
        try_cast(regexp_extract(replace(applicant_count, ',', ''), '[0-9]+') AS INTEGER) AS applicants,
        CASE WHEN applicant_count IS NOT NULL
            THEN coalesce(try_cast(regexp_extract(applicant_count, '^ *([0-9]+)', 1) AS INTEGER), 0)
        END AS raw_number,
        regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS words
    FROM stored_jobs
)
