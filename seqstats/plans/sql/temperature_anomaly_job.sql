-- Mean per year of each valid reading minus the mean of its file.
WITH r AS (
  SELECT file, string_split(line, ',')[1] AS year,
         CASE WHEN regexp_full_match(coalesce(string_split(line, ',')[2], ''), '[+-]?[0-9]+')
              THEN TRY_CAST(string_split(line, ',')[2] AS INTEGER) END AS temp
  FROM readings WHERE NOT regexp_full_match(line, '[\x01-\x20]*')),
a AS (SELECT year, temp - avg(temp) OVER (PARTITION BY file) AS apart FROM r WHERE temp IS NOT NULL)
SELECT year, round(avg(apart), 6) AS anomaly, count(*) AS n FROM a GROUP BY year
