WITH
{{jobs}},
reported AS (SELECT *, applicant_count AS competition, raw_number AS averaged FROM jobs),
{{report_outline}}
SELECT position, line FROM report_outline
