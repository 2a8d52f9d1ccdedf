SELECT * FROM rank_documents
