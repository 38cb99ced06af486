-- The files that are one JSON array of objects, and their objects with the raw fields.
readable_files AS (
    SELECT * FROM (
        SELECT file_id, landed_at, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\[')
            THEN json_extract(content, '$[*]') END AS objects
        FROM landed_files
    )
    WHERE len(list_filter(objects, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
),
landed_records AS (
    SELECT
        *,
        item ->> 'job_id' AS job_id,
        item ->> 'job_title' AS job_title,
        item ->> 'company' AS company,
        item ->> 'location' AS location,
        item ->> 'work_type' AS work_type,
        item ->> 'posted_at' AS posted_at,
        CASE WHEN json_type(item, 'job_insights') = 'ARRAY' THEN item ->> '$.job_insights[*]' END AS job_insights,
        item ->> 'applicant_count' AS applicant_count,
        item ->> 'job_url' AS job_url
    FROM (
        SELECT file_id, landed_at, CAST(generate_subscripts(objects, 1) - 1 AS INTEGER) AS position,
               unnest(objects) AS item
        FROM readable_files
    )
)
