WITH
{{records}},
{{run_snapshots}}
SELECT
    search_id,
    run_id,
    count(ingest_seq) AS total_jobs,
    count(*) FILTER (is_internship) AS internship_count,
    count(*) FILTER (is_remote) AS remote_count,
    count(DISTINCT company) AS unique_companies,
    count(DISTINCT country) AS unique_countries,
    coalesce(round_even(sum(applicants) * 10 / count(applicants), 0) / 10, 0) AS avg_applicants
FROM latest_runs LEFT JOIN run_snapshots USING (search_id, run_id)
GROUP BY search_id, run_id
