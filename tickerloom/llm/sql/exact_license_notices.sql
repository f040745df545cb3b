-- Per document: its words, and the places where those of one of the three base notices stand in a row.
WITH split AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM folded_texts
),
notices(notice, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'),
           (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')
),
places AS (
    SELECT doc_id, label,
           unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(notice)] = notice)) AS place
    FROM split, notices
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
