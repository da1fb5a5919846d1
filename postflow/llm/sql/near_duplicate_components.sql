WITH RECURSIVE split AS MATERIALIZED (
  SELECT doc_id,
         regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM (SELECT DISTINCT doc_id, text FROM documents)
), numbered AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
  FROM numbered
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
  QUALIFY place = 1 OR count(*) OVER ahead = 4
), sizes AS MATERIALIZED (
  SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
  SELECT a.doc_id AS one, b.doc_id AS other
  FROM (FROM shingles JOIN sizes USING (doc_id)) a
  JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.n, b.n
  HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reachable(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM split
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON reached = one
), components AS (
  SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components USING (doc_id)
