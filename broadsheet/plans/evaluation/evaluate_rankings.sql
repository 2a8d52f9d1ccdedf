SELECT * EXCLUDE (n_results) FROM {{quality results=rank_documents}}
