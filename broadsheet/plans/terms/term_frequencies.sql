SELECT docid, term, tf, dl FROM archive_postings WHERE term IN (SELECT term FROM analyze_queries)
