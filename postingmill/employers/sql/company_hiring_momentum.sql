WITH
{{records}},
found AS (
    SELECT company, week FROM records WHERE job_id <> ''
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, ingest_seq) = 1
),
weekly AS (SELECT company, week, count(*) AS postings FROM found WHERE company IS NOT NULL GROUP BY ALL)
SELECT
    this.company,
    this.week,
    this.postings AS new_postings,
    coalesce(earlier.postings, 0) AS previous_week,
    new_postings - previous_week AS change,
    CAST(sum(this.postings) OVER (PARTITION BY this.company ORDER BY this.week) AS BIGINT) AS running_total
FROM weekly AS this LEFT JOIN weekly AS earlier ON earlier.company = this.company AND earlier.week = this.week - 7
