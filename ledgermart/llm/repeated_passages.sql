-- Every window of 35 words is written out and counted.
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), words AS (
  SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), windows AS (
  SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
  FROM words
  WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
  SELECT row_no, place, word, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
  FROM windows
), fates AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM docs LEFT JOIN fates USING (row_no)
GROUP BY row_no, doc_id
