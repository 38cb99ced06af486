WITH
{{landed_records}}
SELECT
    entry.key AS field,
    CASE entry.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    count(*) AS records,
    count(DISTINCT file_id) AS files,
    min(landed_at) AS first_landed,
    max(landed_at) AS last_landed
FROM landed_records, LATERAL json_each(item) AS entry
GROUP BY ALL
