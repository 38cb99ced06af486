WITH
{{records}},
{{postings}},
clues AS (
    SELECT job_id, ingest_seq, 1 AS rank, 'iso' AS source, CAST(posted_date AS DATE) AS recovered_date FROM records
    UNION ALL
    SELECT job_id, ingest_seq, 2, 'day_first', CAST(try_strptime(trim(posted_at), '%d.%m.%Y') AS DATE)
    FROM records WHERE regexp_full_match(posted_at, ' *\d\d\.\d\d\.\d{4} *')
    UNION ALL
    SELECT job_id, ingest_seq, 3, 'relative',
           CAST(fetched_at AS DATE) - CAST(regexp_extract(posted_at, '\d+') AS INTEGER)
    FROM records WHERE regexp_full_match(lower(posted_at), ' *\d{1,4} days? ago *')
),
best AS (
    SELECT * FROM clues WHERE recovered_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY rank, ingest_seq) = 1
)
SELECT job_id, posted_at, recovered_date, source
FROM postings LEFT JOIN best USING (job_id)
WHERE job_id <> '' AND posted_date IS NULL
