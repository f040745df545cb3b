-- Per document: its distinct five-word shingles, its links at a Jaccard similarity of 75%, and its connected group.
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words FROM folded_texts),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: words[i + 1:i + 5])) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id
FROM sizes
