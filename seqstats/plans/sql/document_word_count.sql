-- Token counts over whole document texts (line breaks are separators too).
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
