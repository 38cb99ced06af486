WITH
{{landed_records}},
mentions AS (
    SELECT
        company, file_id, position, landed_at,
        CASE WHEN json_type(item, '$.company_details.industry') = 'VARCHAR'
            THEN nullif(item ->> '$.company_details.industry', '') END AS industry,
        CASE WHEN json_type(item, '$.company_details.followers') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.company_details.followers' AS BIGINT) END AS followers
    FROM landed_records
    WHERE json_type(item, 'company') = 'VARCHAR' AND company <> '' AND json_type(item, 'company_details') = 'OBJECT'
)
SELECT
    company,
    arg_max(industry, (file_id, position)) AS industry,
    arg_max(followers, (file_id, position)) AS followers,
    count(*) AS records,
    max(landed_at) AS last_landed
FROM mentions
GROUP BY company
