-- Counts of items split at whitespace runs: a leading run gives an empty first item,
-- trailing runs nothing, an empty line [''], a whitespace-only line [].
WITH s AS (
  SELECT CASE WHEN regexp_full_match(line, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') END AS items
  FROM corpus)
SELECT word, count(*) AS n FROM (SELECT unnest(items) AS word FROM s) GROUP BY word
