SELECT query, docid, a.rank AS default_rank, a.score AS default_score, b.rank AS exact_rank, b.score AS exact_score
FROM rank_documents a FULL JOIN rank_documents_exact b USING (query, docid)
