WITH
members AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS size
    FROM (SELECT DISTINCT search_id, job_id FROM raw_postings JOIN scrape_runs USING (run_id) WHERE job_id <> '')
)
SELECT a.search_id AS search_a, b.search_id AS search_b, a.size AS postings_a, b.size AS postings_b,
       count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
FROM members AS a JOIN members AS b ON a.job_id = b.job_id AND a.search_id < b.search_id
GROUP BY a.search_id, b.search_id, a.size, b.size
HAVING 10 * shared >= a.size + b.size - shared
