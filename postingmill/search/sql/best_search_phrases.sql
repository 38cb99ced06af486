WITH RECURSIVE
{{saved_phrases}},
held AS (
    SELECT list(phrase) AS phrases
    FROM (SELECT ingest_seq, lower(title) AS lowered FROM stored_jobs WHERE is_internship)
    JOIN (SELECT DISTINCT phrase FROM saved_phrases) ON contains(lowered, phrase)
    GROUP BY ingest_seq
),
steps (step, chosen, newly_covered) AS (
    SELECT 0, CAST([] AS VARCHAR[]), CAST(0 AS BIGINT)
    UNION ALL
    SELECT step + 1, list_append(chosen, phrase), count(*)
    FROM (SELECT step, chosen, unnest(phrases) AS phrase FROM steps JOIN held ON NOT list_has_any(phrases, chosen))
    WHERE step < 14
    GROUP BY step, chosen, phrase
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, phrase) = 1
)
SELECT step, chosen[-1] AS phrase, newly_covered,
       CAST(sum(newly_covered) OVER (ORDER BY step) AS BIGINT) AS total_covered
FROM steps
WHERE step > 0
ORDER BY step
