-- The tokens of a table with a key and a text.
SELECT key, CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS pos, lower(unnest(found)) AS token
FROM (SELECT key, regexp_extract_all(text, '[A-Za-z0-9]+') AS found FROM $texts)
