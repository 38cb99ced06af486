SELECT listing, CAST(place AS INTEGER) AS position, title, company, city, country, posted_date, is_internship,
       is_remote, applicant_count, url
FROM (
    SELECT *, 'recent' AS listing,
           row_number() OVER (ORDER BY posted_date DESC NULLS LAST, applicant_count NULLS FIRST, ingest_seq) AS place
    FROM stored_jobs QUALIFY place <= 20
    UNION ALL
    SELECT *, 'low_competition',
           row_number() OVER (ORDER BY applicant_count, posted_date DESC NULLS LAST, ingest_seq) AS place
    FROM stored_jobs WHERE applicant_count <= '50' QUALIFY place <= 15
)
