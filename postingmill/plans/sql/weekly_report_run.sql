WITH
{{landed_records}},
raw_postings AS (
    SELECT *, landed_at AS fetched_at, row_number() OVER (ORDER BY file_id, position) AS ingest_seq
    FROM landed_records
),
{{records}},
{{postings}},
stored_jobs AS (SELECT * EXCLUDE (applicants) FROM postings),
{{reported}},
{{report_rows}}
SELECT section, line FROM report_rows
