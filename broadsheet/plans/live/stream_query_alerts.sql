SELECT h.*
FROM delivery_hits h LEFT JOIN rank_documents_exact bar ON bar.query = h.query AND bar.rank = 10
WHERE round(h.score, 9) > round(coalesce(bar.score, 0), 9)
