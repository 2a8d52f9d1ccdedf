SELECT query, docid, score FROM compat_hits
