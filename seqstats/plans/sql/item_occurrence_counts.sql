-- Occurrences of each whitespace-split item of the sequences, the empty item included.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(line, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') END AS items
  FROM sequences)
SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM s) GROUP BY item
