WITH
{{jobs}}
SELECT
    count(*) AS total_jobs,
    count(*) FILTER (is_internship) AS internship_count,
    count(*) FILTER (is_remote) AS remote_count,
    count(DISTINCT company) AS unique_companies,
    count(DISTINCT country) AS unique_countries,
    coalesce(round_even(sum(applicants) * 10 / count(applicants), 0) / 10, 0) AS avg_applicants,
    coalesce(round_even(sum(raw_number) * 10 / count(raw_number), 0) / 10, 0) AS avg_applicants_raw
FROM jobs
