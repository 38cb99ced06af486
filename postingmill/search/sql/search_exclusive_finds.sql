SELECT search_id, count(*) AS postings, count(*) FILTER (searches = 1) AS exclusive,
       exclusive / postings AS exclusive_share
FROM (
    SELECT search_id, count(*) OVER (PARTITION BY job_id) AS searches
    FROM (SELECT DISTINCT search_id, job_id FROM raw_postings JOIN scrape_runs USING (run_id) WHERE job_id <> '')
)
GROUP BY search_id
