WITH
spellings AS (
    SELECT company, count(*) AS job_count, regexp_replace(
        array_to_string(regexp_extract_all(lower(nfc_normalize(company)), '[\p{L}\p{N}]+'), ' '),
        '( (gmbh|ag|se|co|kg|ltd|inc|b|v))+$', ''
    ) AS name_key
    FROM stored_jobs
    GROUP BY company
)
SELECT
    company,
    name_key,
    first_value(company) OVER (PARTITION BY name_key ORDER BY job_count DESC, company) AS canonical_name,
    job_count,
    CAST(sum(job_count) OVER (PARTITION BY name_key) AS BIGINT) AS merged_count
FROM spellings
WHERE name_key <> ''
