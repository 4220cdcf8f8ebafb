-- After a user does w, the share of each later action u (rest of the user's sequence).
WITH s AS (
  SELECT user_id, event_type AS item,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, CAST(event_type AS BLOB)) AS pos
  FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
a AS (SELECT *, lead(pos) OVER (PARTITION BY user_id, item ORDER BY pos) AS nxt FROM s)
, c AS (
  SELECT a.item, b.item AS neighbor, count(*) AS n
  FROM a JOIN s b ON a.user_id = b.user_id AND b.pos > a.pos
  GROUP BY a.item, b.item)
SELECT item, neighbor, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY item) AS DOUBLE) AS rel_freq FROM c
