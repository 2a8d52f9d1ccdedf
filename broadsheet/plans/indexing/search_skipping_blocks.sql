SELECT * FROM rank_documents_exact
