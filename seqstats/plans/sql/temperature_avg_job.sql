-- Mean temperature per year over the checked readings, in single precision.
SELECT string_split(line, ',')[1] AS year,
       CAST(CAST(sum(CAST(string_split(line, ',')[2] AS BIGINT)) AS DOUBLE) / count(*) AS FLOAT) AS avg_temp
FROM readings_valid
WHERE NOT regexp_full_match(line, '[\x01-\x20]*')
GROUP BY ALL
