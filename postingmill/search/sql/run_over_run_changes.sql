WITH
comparisons AS (
    SELECT search_id, run_id, lag(run_id) OVER (PARTITION BY search_id ORDER BY started_at, run_id) AS previous_run_id
    FROM (SELECT DISTINCT * FROM scrape_runs WHERE status = 'succeeded')
    QUALIFY previous_run_id IS NOT NULL
),
members AS (
    SELECT run_id AS holder, job_id, first(job_title ORDER BY ingest_seq) AS job_title
    FROM raw_postings WHERE job_id <> '' GROUP BY ALL
),
present AS (SELECT * FROM comparisons JOIN members ON holder = run_id),
earlier AS (SELECT * FROM comparisons JOIN members ON holder = previous_run_id)
SELECT search_id, run_id, previous_run_id, job_id, 'new' AS change, job_title
FROM present ANTI JOIN earlier USING (run_id, job_id)
UNION ALL
SELECT search_id, run_id, previous_run_id, job_id, 'gone', job_title
FROM earlier ANTI JOIN present USING (run_id, job_id)
