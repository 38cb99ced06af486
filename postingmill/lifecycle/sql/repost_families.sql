WITH RECURSIVE
{{jobs}},
titled AS (
    SELECT *, min(ingest_seq) OVER (PARTITION BY company, city, word_set) AS node
    FROM (SELECT *, list_sort(list_distinct(list_filter(words, lambda word: length(word) > 1))) AS word_set FROM jobs)
    WHERE company IS NOT NULL AND city IS NOT NULL AND len(word_set) > 0
),
nodes AS (SELECT * FROM titled WHERE node = ingest_seq),
links AS (
    SELECT a.node AS a, b.node AS b
    FROM nodes AS a JOIN nodes AS b USING (company, city)
    WHERE 5 * len(list_intersect(a.word_set, b.word_set)) >= 4 * len(list_distinct(a.word_set || b.word_set))
),
reached (node, origin) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT b, origin FROM reached JOIN links ON a = node WHERE origin < b
)
SELECT ingest_seq, job_id, family_seq, count(*) OVER (PARTITION BY family_seq) AS family_size
FROM titled JOIN (SELECT node, min(origin) AS family_seq FROM reached GROUP BY node) USING (node)
QUALIFY family_size > 1
