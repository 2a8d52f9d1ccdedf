SELECT term, CAST(sum(qtf * n_lines) AS BIGINT) AS uses FROM analyze_queries GROUP BY term
