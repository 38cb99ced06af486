-- The jobs with applicant counts read as numbers.
{{jobs}},
reported AS (SELECT *, applicants AS competition, applicants AS averaged FROM jobs)
