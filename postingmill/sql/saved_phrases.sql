-- Each search's distinct lower-cased phrases.
saved_phrases AS (
    SELECT DISTINCT search_id, lower(phrase) AS phrase
    FROM (SELECT search_id, unnest(phrases) AS phrase FROM saved_searches)
    WHERE phrase <> ''
)
