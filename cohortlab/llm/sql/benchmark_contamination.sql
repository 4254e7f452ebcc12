-- Every shingle of every benchmark item looked up in every document.
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words, least(len(words), 5) AS width,
           list_distinct([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS shingles
    FROM benchmark
    WHERE width > 0
), wanted AS (
    SELECT item_id, len(shingles) AS size, unnest(shingles) AS shingle FROM items
), worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words,
           unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM documents
), held AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS shingle
    FROM worded
), leaks AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
