SELECT * FROM tokenize_corpus WHERE token NOT IN (SELECT word FROM stop_words)
