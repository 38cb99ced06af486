WITH
{{pay}}
SELECT country, currency, is_internship, n AS job_count,
       pays[(n + 3) // 4] AS p25, pays[(n + 1) // 2] AS median, pays[(3 * n + 3) // 4] AS p75
FROM (
    SELECT country, currency, is_internship, count(*) AS n, list_sort(list((yearly_min + yearly_max) / 2)) AS pays
    FROM pay GROUP BY ALL
)
