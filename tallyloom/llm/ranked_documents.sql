WITH occurrences AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'query', item_id, text FROM benchmark
    )
),
counts AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM occurrences WHERE side = 'document' GROUP BY ALL
),
corpus AS (SELECT count(DISTINCT doc_id) AS size, sum(tf) AS total_length FROM counts),
postings AS (
    SELECT doc_id, term, tf,
        count(*) OVER (PARTITION BY term) AS df,
        floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT AS weight,
        75 + (25 * sum(tf) OVER (PARTITION BY doc_id) * size) // total_length AS relative_length
    FROM counts, corpus
),
scores AS (
    SELECT id AS item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 12 * relative_length)))::BIGINT AS score
    FROM occurrences JOIN postings USING (term)
    WHERE side = 'query'
    GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
