WITH scored AS {{compat_hits_of postings=archive_postings}}
SELECT * FROM {{placed hits=scored}}
