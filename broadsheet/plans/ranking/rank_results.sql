SELECT query, place AS rank, docid, score, title FROM compat_hits
