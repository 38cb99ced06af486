WITH
{{records}},
{{postings}}
SELECT CAST(posted_date AS DATE) AS date, count(*) AS posts FROM postings WHERE posted_date IS NOT NULL GROUP BY ALL
