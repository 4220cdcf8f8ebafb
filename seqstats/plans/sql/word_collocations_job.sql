-- Log-likelihood ratio of each pair of neighboring words against independent words.
WITH w AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus),
p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM w WHERE len(w) > 1),
n AS (SELECT word, next_word, count(*) AS n FROM p GROUP BY ALL),
c AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY word) AS DOUBLE) AS a, CAST(sum(n) OVER (PARTITION BY next_word) AS DOUBLE) AS b,
         CAST(sum(n) OVER () AS DOUBLE) AS t
  FROM n)
SELECT word, next_word, n, round(2 * (
         n * ln(n / (a * b / t))
         + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
         + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
         + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END), 3) AS score
FROM c WHERE n >= 5 AND n * t > a * b
