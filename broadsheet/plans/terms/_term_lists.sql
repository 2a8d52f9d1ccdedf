-- The ordered terms of every row of $texts, given its analysed $words.
SELECT key, coalesce(terms, []) AS terms, coalesce(length(terms), 0) AS dl
FROM $texts LEFT JOIN (SELECT key, list(term ORDER BY pos) AS terms FROM $words GROUP BY key) USING (key)
