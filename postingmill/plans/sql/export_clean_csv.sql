SELECT
    nullif(COLUMNS(['job_id', 'title', 'company', 'city', 'country']), ''),
    strftime(posted_date, '%Y-%m-%d %H:%M:%S') AS posted_date,
    nullif(employment_type, '') AS employment_type,
    if(is_internship, 'True', 'False') AS is_internship,
    if(is_remote, 'True', 'False') AS is_remote,
    nullif(COLUMNS(['applicant_count', 'url']), '')
FROM stored_jobs
