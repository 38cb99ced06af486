WITH
evidence AS (SELECT city, country FROM stored_jobs WHERE NOT is_remote AND city <> '' AND country NOT IN ('', city)),
bare AS (
    SELECT city AS place, count(*) AS job_count FROM stored_jobs WHERE city = country AND city <> '' GROUP BY city
),
resolved AS (
    SELECT
        *,
        place IN (SELECT country FROM evidence) AS is_country,
        (
            SELECT country FROM evidence
            WHERE city = if(place LIKE 'Greater _% Area', place[9:-6], place)
            GROUP BY country ORDER BY count(*) DESC, country LIMIT 1
        ) AS lies_in
    FROM bare
)
SELECT
    place,
    job_count,
    CASE WHEN is_country THEN 'country' WHEN lies_in IS NOT NULL THEN 'city' ELSE 'unknown' END AS kind,
    if(is_country, place, lies_in) AS resolved_country
FROM resolved
