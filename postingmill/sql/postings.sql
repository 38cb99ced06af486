-- The first record of each id.
postings AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq) = 1
)
