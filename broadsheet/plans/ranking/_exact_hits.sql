WITH scored AS {{exact_hits_of postings=archive_postings queries=analyze_queries}}
SELECT * FROM {{placed hits=scored}}
