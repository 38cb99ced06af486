WITH
{{top_companies}}
SELECT company, job_count, locations FROM top_companies
ORDER BY job_count DESC, company DESC NULLS LAST
