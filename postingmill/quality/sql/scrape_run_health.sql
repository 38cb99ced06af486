WITH
log AS (SELECT DISTINCT * FROM scrape_runs),
delivered AS (
    SELECT run_id, count(*) AS fetched, count(DISTINCT nullif(job_id, '')) AS ids FROM raw_postings GROUP BY run_id
)
SELECT
    run_id,
    log.run_id IS NOT NULL AS logged,
    log.search_id,
    status,
    CAST(floor((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS BIGINT) AS seconds,
    coalesce(fetched, 0) AS records,
    coalesce(ids, 0) AS postings,
    CASE WHEN saved_searches.search_id IS NOT NULL THEN records >= coalesce(max_results, 100) END AS hit_limit
FROM log
FULL JOIN delivered USING (run_id)
LEFT JOIN saved_searches ON saved_searches.search_id = log.search_id
