-- The 50 documents with the highest whole-number BM25 score for each benchmark item.
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM folded_texts
),
asked AS (
    SELECT DISTINCT item_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM benchmark, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS words(word)
),
postings AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM terms),
lengths AS (
    SELECT doc_id, 50 + 50 * count(*) * any_value(n_documents) // any_value(n_terms) AS m
    FROM terms, corpus
    GROUP BY doc_id
),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_documents) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus
    GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
