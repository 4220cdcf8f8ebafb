WITH others AS (SELECT * FROM events WHERE event_type <> 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL),
bought AS (SELECT row_number() OVER () AS nth, * FROM events WHERE event_type = 'purchase'),
found AS (
  SELECT b.nth, o.event_id, o.event_type, o.ts,
         row_number() OVER (PARTITION BY b.nth ORDER BY o.ts DESC, o.event_id DESC, o.event_type DESC) AS place
  FROM bought b JOIN others o ON o.user_id = b.user_id AND o.ts < b.ts)
SELECT b.event_id, b.user_id, b.value, f.event_id AS source_event_id, f.event_type AS source_type,
       date_diff('microsecond', f.ts, b.ts) / 1e6 AS wait_seconds
FROM bought b LEFT JOIN found f ON f.nth = b.nth AND f.place = 1
