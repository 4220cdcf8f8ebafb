-- Per file the pair with the largest rest-of-line share; ties by count, then in byte order.
WITH l AS MATERIALIZED (
  SELECT file, row_number() OVER () AS rid,
         CASE WHEN regexp_full_match(line, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') END AS items
  FROM sequences),
s AS MATERIALIZED (
  SELECT file, rid, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos FROM l),
n AS MATERIALIZED (
  SELECT a.file, a.item, b.item AS neighbor, count(*) AS n
  FROM s a JOIN s b ON a.rid = b.rid AND b.pos > a.pos GROUP BY ALL),
r AS (
  SELECT *, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY file, item) AS DOUBLE) AS rel_freq FROM n)
SELECT file, item, neighbor, n, rel_freq FROM r
QUALIFY row_number() OVER (PARTITION BY file ORDER BY rel_freq DESC, n DESC, item, neighbor) = 1
