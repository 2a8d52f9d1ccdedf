SELECT query, docid, CAST(count(*) AS INTEGER) AS n_runs, min(rank) AS best_rank, title
FROM (SELECT * FROM rank_documents UNION ALL SELECT * FROM rank_documents_exact UNION ALL SELECT * FROM bm25_baseline) r
WHERE NOT EXISTS (SELECT 1 FROM judgments j WHERE j.query_text = r.query AND j.docid = r.docid AND grade IS NOT NULL)
GROUP BY query, docid, title
