-- The default search over any table of $articles.
WITH own_texts AS MATERIALIZED {{lead_texts articles=$articles n=5}},
own_words AS MATERIALIZED {{analysed texts=own_texts}},
own_postings AS {{postings texts=own_texts words=own_words}},
own_hits AS {{compat_hits_of postings=own_postings}}
SELECT * FROM {{walk hits=own_hits k=10 threshold=0.5}}
