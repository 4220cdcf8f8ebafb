-- Until-repeat relative frequencies N(w,u) / N(w,*).
WITH l AS MATERIALIZED (
  SELECT row_number() OVER () AS rid,
         CASE WHEN regexp_full_match(line, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') END AS items
  FROM sequences),
s AS MATERIALIZED (
  SELECT rid, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos FROM l),
a AS MATERIALIZED (
  SELECT *, lead(pos) OVER (PARTITION BY rid, item ORDER BY pos) AS nxt FROM s)
, c AS (
  SELECT a.item, b.item AS neighbor, count(*) AS n
  FROM a JOIN s b ON a.rid = b.rid AND b.pos > a.pos AND (a.nxt IS NULL OR b.pos < a.nxt)
  GROUP BY a.item, b.item)
SELECT item, neighbor, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY item) AS DOUBLE) AS rel_freq FROM c
