SELECT search_id, job_id, ingest_seq, fetched_at, phrase, job_title, job_url
FROM raw_postings
JOIN scrape_runs USING (run_id)
JOIN (
    SELECT search_id, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS place FROM saved_searches
) USING (search_id)
WHERE job_id <> '' AND phrase <> '' AND contains(lower(job_title), lower(phrase))
QUALIFY row_number() OVER (PARTITION BY search_id, job_id ORDER BY ingest_seq, place) = 1
