WITH
{{records}},
{{postings}},
votes AS (
    SELECT job_id, count(*) FILTER (real_internship) AS ayes, count(*) FILTER (NOT real_internship) AS noes
    FROM (SELECT DISTINCT * FROM posting_reviews)
    GROUP BY job_id
)
SELECT
    nullif(regexp_extract(lower(job_title), '[\p{L}\p{N}]*(intern|praktikum|praktikant)[\p{L}\p{N}]*'), '')
        AS trigger_word,
    count(*) AS postings,
    count(*) FILTER (ayes <> noes) AS reviewed,
    count(*) FILTER (ayes > noes) AS confirmed
FROM postings LEFT JOIN votes USING (job_id)
WHERE job_id <> ''
GROUP BY ALL
