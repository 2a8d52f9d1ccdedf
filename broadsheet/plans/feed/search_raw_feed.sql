SELECT r.*, delivery_id FROM {{compat_search articles=current_articles}} r JOIN current_articles ON id = docid
