-- One row per token with its 0-based position in the line.
WITH w AS (SELECT file, "offset", regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws FROM corpus)
SELECT file, "offset", CAST(unnest(generate_series(0, len(ws) - 1)) AS INTEGER) AS pos, unnest(ws) AS word FROM w
