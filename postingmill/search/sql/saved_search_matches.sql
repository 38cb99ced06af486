WITH
{{records}},
{{postings}},
{{saved_phrases}},
matches AS (
    SELECT DISTINCT search_id, max_results, ingest_seq, job_id, job_title, posted_date
    FROM saved_searches
    JOIN saved_phrases USING (search_id)
    JOIN postings ON contains(lower(job_title), phrase)
    WHERE job_id <> ''
      AND contains(lower(coalesce(postings.location, '')), lower(coalesce(saved_searches.location, '')))
      AND epoch_us((SELECT max(fetched_at) FROM records)) - epoch_us(posted_date)
          BETWEEN 0 AND coalesce(max_age_days, 30) * 86400e6
)
SELECT
    search_id,
    CAST(row_number() OVER (PARTITION BY search_id ORDER BY posted_date DESC, ingest_seq) AS INTEGER) AS position,
    job_id, job_title, posted_date
FROM matches
QUALIFY position <= coalesce(max_results, 100)
