WITH bags AS {{term_bags words=request_words}},
scored AS {{exact_hits_of postings=archive_postings queries=bags}}
SELECT w.*, n_requests FROM {{walk hits=scored k=10 threshold=0.5}} w JOIN request_texts ON key = query
