-- Ten words per file by count times ln(files / files with the word).
WITH n AS (
  SELECT file, word, count(*) AS n
  FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus) GROUP BY file, word),
s AS (
  SELECT file, word, n,
         round(n * ln(CAST((SELECT count(DISTINCT file) FROM n) AS DOUBLE) / count(*) OVER (PARTITION BY word)), 9) AS score
  FROM n)
SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM s QUALIFY rank <= 10
