SELECT keyword, title, company, city, country, posted_date
FROM (SELECT *, unnest(['Product Manager', 'pro_uct%intern', 'women''s', 'b2b\b2c']) AS keyword FROM stored_jobs)
WHERE lower(title) LIKE '%' || lower(keyword) || '%'
ORDER BY keyword, posted_date DESC NULLS LAST, ingest_seq
