SELECT replace(query, ' ', '_') AS report_name, query, rank, docid, score, coalesce(title, 'null') AS title_text
FROM rank_documents
