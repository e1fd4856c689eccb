WITH texts AS (
    SELECT doc_id AS id, true AS is_document, text FROM documents
    UNION ALL
    SELECT item_id, false, text FROM benchmark
), split AS (
    SELECT
        id,
        is_document,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id, least(len(words), 10) AS size, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM split WHERE NOT is_document)
    WHERE len(words) > 0
), placed AS (
    SELECT id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split WHERE is_document
), runs AS (
    SELECT id, start, list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), phrases AS (
    SELECT id, start, array_to_string(run[1:size], ' ') AS phrase FROM runs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT p.id, w.id::VARCHAR AS item, unnest(range(p.start, p.start + w.size)) AS place
    FROM phrases p
    JOIN windows w USING (phrase)
), totals AS (
    SELECT
        id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split
LEFT JOIN totals USING (id)
WHERE is_document
