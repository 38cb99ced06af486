SELECT week, CAST((epoch_us(clock) - epoch_us(fetched_at)) // 86400000000 AS INTEGER) AS days_late, count(*) AS records
FROM (
    SELECT fetched_at, CAST(date_trunc('week', fetched_at) AS DATE) AS week,
           max(fetched_at) OVER (ORDER BY ingest_seq) AS clock
    FROM raw_postings
)
GROUP BY ALL
