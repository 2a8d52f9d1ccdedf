SELECT * FROM {{postings texts=archive_texts words=archive_words}}
