SELECT
    CAST(weekday AS INTEGER) AS weekday,
    CAST(hour AS INTEGER) AS hour,
    count(posted_date) AS posts,
    count(*) FILTER (is_internship) AS internships,
    posts / nullif(sum(posts) OVER (), 0) AS share
FROM (SELECT weekday, unnest(range(24)) AS hour FROM range(1, 8) AS days (weekday)) AS slots
LEFT JOIN stored_jobs ON isodow(posted_date) = weekday AND hour(posted_date) = hour
GROUP BY slots.weekday, slots.hour
ORDER BY weekday, hour
