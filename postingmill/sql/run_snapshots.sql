-- Each search's latest successful run, and the first record per id of those runs.
latest_runs AS (
    SELECT search_id, run_id FROM scrape_runs WHERE status = 'succeeded'
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY started_at DESC, run_id DESC) = 1
),
run_snapshots AS (
    SELECT * FROM records JOIN latest_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, job_id ORDER BY ingest_seq) = 1
)
