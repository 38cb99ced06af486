WITH
{{records}}
SELECT ingest_seq, job_id, job_title, company, location, work_type, posted_at, job_insights, applicant_count, job_url
FROM records
WHERE contains(lower(location), 'germany')
  AND (SELECT max(fetched_at) FROM records) BETWEEN posted_date AND posted_date + INTERVAL 30 DAY
  -- The role phrases of the default search.
  AND list_bool_or(list_transform([
      'product manager intern', 'product manager praktikum', 'product manager werkstudent',
      'junior product manager', 'associate product manager', 'product owner intern', 'product owner praktikum',
      'technical sales intern', 'sales engineer intern', 'pre-sales intern', 'solutions engineer intern',
      'business development intern', 'sales praktikum', 'vertrieb praktikum'
  ], lambda phrase: contains(lower(job_title), phrase)))
ORDER BY posted_date DESC, ingest_seq
LIMIT 100
