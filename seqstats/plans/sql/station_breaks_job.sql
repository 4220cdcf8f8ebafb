-- For every year of a station, the squared deviations that separate means before and from that year take away.
WITH p AS (
  SELECT file, trim(string_split(line, ',')[1], (SELECT string_agg(chr(CAST(i AS INTEGER)), '') FROM range(1, 33) r(i))) AS y,
         string_split(line, ',')[2] AS x
  FROM readings),
r AS (
  SELECT file, TRY_CAST(y AS INTEGER) AS year, TRY_CAST(x AS INTEGER) AS temp
  FROM p WHERE regexp_full_match(y, '[+-]?[0-9]+') AND regexp_full_match(x, '[+-]?[0-9]+')),
v AS (SELECT * FROM r WHERE year IS NOT NULL AND temp IS NOT NULL),
s AS (
  SELECT y.file, y.year, avg(v.temp) FILTER (v.year < y.year) AS mean_before, avg(v.temp) FILTER (v.year >= y.year) AS mean_after,
         var_pop(v.temp) * count(*) AS all_squares,
         var_pop(v.temp) FILTER (v.year < y.year) * count(*) FILTER (v.year < y.year)
         + var_pop(v.temp) FILTER (v.year >= y.year) * count(*) FILTER (v.year >= y.year) AS rest
  FROM (SELECT DISTINCT file, year FROM v) y JOIN v USING (file) GROUP BY ALL)
SELECT file AS station, year AS break_year, mean_before, mean_after, round((all_squares - rest) / all_squares, 9) AS explained
FROM s WHERE mean_before IS NOT NULL AND all_squares > 0
QUALIFY row_number() OVER (PARTITION BY file ORDER BY explained DESC, year) = 1
