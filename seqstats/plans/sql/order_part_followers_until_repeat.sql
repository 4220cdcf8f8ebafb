-- Per part, the share of each part among the later lines of its order before the part repeats.
WITH s AS (
  SELECT l_orderkey AS g, CAST(l_partkey AS VARCHAR) AS item,
         row_number() OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey) AS pos
  FROM lineitem
  WHERE l_partkey IS NOT NULL AND l_linenumber IS NOT NULL),
a AS (SELECT *, lead(pos) OVER (PARTITION BY g, item ORDER BY pos) AS nxt FROM s),
c AS (
  SELECT a.item, b.item AS neighbor, count(*) AS n
  FROM a JOIN s b ON a.g = b.g AND b.pos > a.pos AND (a.nxt IS NULL OR b.pos < a.nxt)
  GROUP BY a.item, b.item)
SELECT item, neighbor, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY item) AS DOUBLE) AS rel_freq FROM c
