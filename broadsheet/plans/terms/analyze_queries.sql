SELECT query, term, qtf, n_terms, n_lines FROM {{term_bags words=batch_words}} JOIN batch_texts ON key = query
