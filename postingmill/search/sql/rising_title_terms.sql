WITH
{{jobs}},
dated AS (SELECT words, max(CAST(posted_date AS DATE)) OVER () - CAST(posted_date AS DATE) AS days_back FROM jobs)
SELECT
    word,
    count(*) FILTER (days_back < 28) AS recent_count,
    count(*) FILTER (days_back >= 28) AS prior_count,
    ((recent_count + 1) / (SELECT count(*) + 1 FROM dated WHERE days_back < 28))
        / ((prior_count + 1) / (SELECT count(*) + 1 FROM dated WHERE days_back BETWEEN 28 AND 55)) AS lift
FROM (SELECT days_back, unnest(list_distinct(words)) AS word FROM dated WHERE days_back < 56)
GROUP BY word
HAVING count(*) >= 5
