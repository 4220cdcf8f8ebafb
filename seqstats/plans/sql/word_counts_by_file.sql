-- Token counts per input file.
SELECT file, word, count(*) AS n
FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus)
GROUP BY file, word
