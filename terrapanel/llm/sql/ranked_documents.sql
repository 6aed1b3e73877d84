-- Scores every document that has a term of an item, without bounds.
WITH texts AS (
    SELECT doc_id AS id, TRUE AS is_document, text FROM documents UNION ALL SELECT item_id, FALSE, text FROM benchmark
),
terms AS (
    SELECT id, is_document,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
           )) AS term
    FROM texts
),
postings AS (SELECT id AS doc_id, term, count(*) AS frequency FROM terms WHERE is_document GROUP BY ALL),
lengths AS (SELECT doc_id, sum(frequency) AS length FROM postings GROUP BY doc_id),
norms AS (SELECT doc_id, 50 + 50 * length * count(*) OVER () // sum(length) OVER () AS norm FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * frequency // (1000 * frequency + 20 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE NOT is_document)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
