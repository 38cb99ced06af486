WITH
{{records}},
{{postings}},
insights AS (
    SELECT
        *,
        CASE
            WHEN lower(insight) IN ('on-site', 'hybrid', 'remote') THEN 'mode'
            WHEN lower(insight) IN ('full-time', 'part-time', 'contract', 'temporary', 'internship') THEN 'type'
            WHEN regexp_matches(insight, '^[€£$][0-9]') THEN 'pay'
            WHEN insight IS NOT NULL THEN 'other'
        END AS kind
    FROM (
        SELECT ingest_seq, unnest(job_insights) AS insight, generate_subscripts(job_insights, 1) AS place FROM postings
    )
)
SELECT
    ingest_seq,
    job_id,
    arg_min(insight, place) FILTER (kind = 'mode') AS work_mode,
    arg_min(insight, place) FILTER (kind = 'type') AS contract_type,
    arg_min(insight, place) FILTER (kind = 'pay') AS pay_text,
    CAST(count(*) FILTER (kind = 'other') AS INTEGER) AS other_count
FROM postings LEFT JOIN insights USING (ingest_seq)
GROUP BY ingest_seq, job_id
