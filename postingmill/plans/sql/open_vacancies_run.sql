WITH
{{records}},
listed AS (
    SELECT
        * REPLACE (arg_max(applicant_count, (fetched_at, ingest_seq)) OVER posting AS applicant_count),
        min(fetched_at) OVER posting AS found_at,
        list_transform([company, job_title, location], lambda part:
            trim(regexp_replace(lower(part), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')
        ) AS parts
    FROM records
    WHERE job_id <> ''
    WINDOW posting AS (PARTITION BY job_id)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, ingest_seq DESC) = 1
        AND fetched_at >= (SELECT max(fetched_at) FROM raw_postings) - INTERVAL 7 DAY
),
vacancies AS (
    SELECT *, count(*) OVER (PARTITION BY vacancy) AS postings, min(found_at) OVER (PARTITION BY vacancy) AS first_seen
    FROM (SELECT *, if(parts[1] <> '' AND parts[2] <> '' AND parts[3] <> '', parts, [job_id]) AS vacancy FROM listed)
    QUALIFY row_number() OVER (PARTITION BY vacancy ORDER BY fetched_at DESC, ingest_seq DESC) = 1
),
votes AS (
    SELECT job_id, count(*) FILTER (real_internship) AS ayes, count(*) FILTER (NOT real_internship) AS noes
    FROM (SELECT DISTINCT * FROM posting_reviews)
    GROUP BY job_id
)
SELECT job_id, title, company, city, country, posted_date, employment_type,
       if(ayes <> noes, ayes > noes, is_internship) AS is_internship, is_remote, applicant_count, url, ingest_seq,
       postings, first_seen
FROM vacancies LEFT JOIN votes USING (job_id)
