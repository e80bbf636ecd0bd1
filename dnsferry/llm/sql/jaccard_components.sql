-- Each document's number of four-word shingles, and the first document that similarities of 0.85 lead to.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(shingle, ' ') AS shingle
    FROM (
        SELECT doc_id, unnest([words[i:i + 3] FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
        FROM ${document_words} WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
