-- The report's headings, count line and data rows, numbered in reading order.
{{report_rows}},
report_outline AS (
    SELECT row_number() OVER (ORDER BY part, place) AS position, line
    FROM (
        SELECT part, place, line FROM report_rows
        UNION ALL
        SELECT 4, 0, 'Found **' || count(*) || ' internship positions**:'
        FROM reported WHERE is_internship HAVING count(*) > 0
        UNION ALL
        VALUES
            (1, -1, '## Quick Statistics'),
            (2, -1, '## Opportunities by Country'),
            (3, -1, '## Top Hiring Companies'),
            (4, -1, '## Internship Positions'),
            (5, -1, '## Hidden Gems (Low Competition)'),
            (6, -1, '## All Recent Opportunities')
    )
)
