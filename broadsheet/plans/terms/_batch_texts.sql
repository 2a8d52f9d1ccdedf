SELECT query_text AS key, query_text AS text, count(*) AS n_lines FROM query_lines GROUP BY query_text
