WITH split AS (
  SELECT row_number() OVER () AS id, CASE WHEN regexp_full_match(line, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') END AS items
  FROM sequences),
tested AS (SELECT id, items[:-2] AS history, items[-1] AS target, items[-2] AS item FROM split WHERE len(items) >= 2),
placed AS (SELECT id, unnest(history) AS item, generate_subscripts(history, 1) AS pos FROM tested),
counts AS (
  SELECT a.item, b.item AS neighbor, count(*) AS n FROM placed a JOIN placed b ON a.id = b.id AND a.pos < b.pos GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY n DESC, encode(neighbor)) AS place FROM counts),
found AS (SELECT t.id, r.place FROM tested t LEFT JOIN ranked r ON r.item = t.item AND r.neighbor = t.target)
SELECT k, count(*) AS n_lines, count(*) FILTER (place <= k) AS hits, count(*) FILTER (place <= k) / count(*) AS hit_rate
FROM found, range(1, 11) ks(k) GROUP BY k
