SELECT query_text AS query, docid, max(grade) AS label
FROM judgments
WHERE grade IS NOT NULL AND query_text IN (SELECT query_text FROM query_lines) AND docid IN (SELECT id FROM articles)
GROUP BY query_text, docid
