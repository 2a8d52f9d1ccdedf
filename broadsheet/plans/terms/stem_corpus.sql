SELECT key AS docid, pos, token, term FROM archive_words
