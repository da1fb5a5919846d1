WITH split AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), numbered AS (
  SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
  SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
  FROM numbered
  WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
  SELECT row_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats
  FROM passages
), covered AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_id)
GROUP BY row_id, doc_id
