SELECT request_id, coalesce(docids, []) AS docids, top_score
FROM requests LEFT JOIN (
    SELECT query, list(docid ORDER BY rank) AS docids, arg_min(score, rank) AS top_score
    FROM answer_requests_from_index GROUP BY query
) USING (query)
