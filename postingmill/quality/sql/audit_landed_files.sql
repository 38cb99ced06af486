WITH
{{landed_records}},
checked AS (
    SELECT file_id, CAST(len(objects) AS INTEGER) AS records, list_filter(
        ['job_id', 'job_title', 'location', 'posted_at', 'job_insights'],
        lambda field: len(list_filter(objects, lambda item: list_contains(json_keys(item), field))) = 0
    ) AS lacking
    FROM readable_files
)
SELECT
    file_id,
    CASE
        WHEN records IS NULL THEN 'malformed'
        WHEN records = 0 THEN 'empty'
        WHEN len(lacking) > 0 THEN 'missing_fields'
        ELSE 'ok'
    END AS status,
    records,
    CASE WHEN status = 'missing_fields' THEN array_to_string(lacking, ',') END AS missing,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS duplicate_of
FROM landed_files LEFT JOIN checked USING (file_id)
