WITH
{{saved_phrases}}
SELECT phrase, searches, count(ingest_seq) AS job_count, count(*) FILTER (is_internship) AS internships
FROM (SELECT phrase, count(*) AS searches FROM saved_phrases GROUP BY phrase)
LEFT JOIN (SELECT *, lower(title) AS lowered FROM stored_jobs) ON contains(lowered, phrase)
GROUP BY phrase, searches
