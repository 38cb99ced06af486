-- The data rows of the report's six tables. Needs "reported": the jobs with the value that ranks their
-- applicant counts, "competition", and the one that is averaged, "averaged".
{{top_companies}},
statistics AS (
    SELECT
        ['Total Positions', 'Internships', 'Remote-Friendly', 'Companies Hiring', 'Countries', 'Avg. Applicants']
            AS labels,
        CAST([
            count(*), count(*) FILTER (is_internship), count(*) FILTER (is_remote),
            count(DISTINCT company), count(DISTINCT country)
        ] AS VARCHAR[])
        || [coalesce(printf('%.1f', nullif(round_even(sum(averaged) * 10 / count(averaged), 0), 0) / 10), '0')]
            AS figures
    FROM reported
),
listed AS (
    SELECT 4 AS part, row_number() OVER (ORDER BY posted_date DESC NULLS LAST, ingest_seq) AS place, *
    FROM reported WHERE is_internship
    UNION ALL
    SELECT 5, row_number() OVER (ORDER BY competition, posted_date DESC NULLS LAST, ingest_seq) AS place, *
    FROM reported WHERE competition <= '50' QUALIFY place <= 15
    UNION ALL
    SELECT 6, row_number() OVER (ORDER BY posted_date DESC NULLS LAST, competition NULLS FIRST, ingest_seq) AS place, *
    FROM reported QUALIFY place <= 20
),
report_cells AS (
    SELECT 1 AS part, generate_subscripts(labels, 1) AS place,
           ['**' || unnest(labels) || '**', unnest(figures)] AS cells
    FROM statistics
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY count(*) DESC, country DESC NULLS LAST),
           [country] || CAST([count(*), count(*) FILTER (is_internship), count(*) FILTER (is_remote)] AS VARCHAR[])
    FROM reported GROUP BY country
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY job_count DESC, company DESC NULLS LAST),
           ['**' || coalesce(company, 'N/A') || '**', CAST(job_count AS VARCHAR), left(nullif(locations, ''), 40)]
    FROM top_companies
    UNION ALL
    SELECT part, place, [
        left(title, 50),
        left(company, 25),
        left(coalesce(city, 'N/A') || ', ' || coalesce(country, 'N/A'), 30),
        strftime(posted_date, '%Y-%m-%d'),
        nullif(applicant_count, ''),
        if(is_remote, 'Yes', 'No'),
        '[Apply](' || nullif(url, '') || ')'
    ]
    FROM listed
),
report_rows AS (
    SELECT
        part,
        place,
        ['statistics', 'countries', 'companies', 'internships', 'low_competition', 'recent'][part] AS section,
        '| ' || array_to_string(list_transform(cells, lambda cell:
            coalesce(regexp_replace(replace(cell, '|', '\|'), '[\r\n]', ' ', 'g'), 'N/A')
        ), ' | ') || ' |' AS line
    FROM report_cells
)
