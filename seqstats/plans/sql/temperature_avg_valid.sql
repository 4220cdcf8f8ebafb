-- Mean temperature per year over valid readings only, with the number of valid lines.
WITH r AS (
  SELECT string_split(line, ',')[1] AS year,
         CASE WHEN regexp_full_match(coalesce(string_split(line, ',')[2], ''), '[+-]?[0-9]+')
              THEN TRY_CAST(string_split(line, ',')[2] AS INTEGER) END AS temp
  FROM readings
  WHERE NOT regexp_full_match(line, '[\x01-\x20]*'))
SELECT year, CAST(CAST(sum(CAST(temp AS BIGINT)) AS DOUBLE) / count(*) AS FLOAT) AS avg_temp, count(*) AS n
FROM r WHERE temp IS NOT NULL GROUP BY year
