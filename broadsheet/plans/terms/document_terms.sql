SELECT key AS docid, terms, dl FROM {{term_lists texts=archive_texts words=archive_words}}
