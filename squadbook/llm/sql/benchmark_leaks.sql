WITH words AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS w
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
shingles AS (
    SELECT DISTINCT doc_id, item_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS n_item_shingles
    FROM shingles WHERE item_id IS NOT NULL)
SELECT doc_id, items.item_id, count(*) AS n_shared, n_item_shingles,
       count(*) / n_item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, n_item_shingles
HAVING 5 * count(*) >= 4 * n_item_shingles
