WITH
{{jobs}},
worded AS (SELECT *, count(*) OVER () AS n, avg(len(words)) OVER () AS mean_length FROM jobs WHERE len(words) > 0),
occurrences AS (
    SELECT ingest_seq, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT ingest_seq, unnest(words) AS word FROM worded)
    WHERE word IN ('product', 'manager', 'intern')
    GROUP BY ingest_seq, word
),
scored AS (
    SELECT ingest_seq, job_id, title, company,
           sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean_length)))
               AS score
    FROM worded JOIN occurrences USING (ingest_seq)
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, ingest_seq) AS INTEGER) AS position, * FROM scored
ORDER BY position
LIMIT 100
