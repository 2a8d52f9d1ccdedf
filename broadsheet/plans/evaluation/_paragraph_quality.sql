WITH own_texts AS MATERIALIZED {{lead_texts articles=articles n=$n}},
own_words AS MATERIALIZED {{analysed texts=own_texts}},
own_postings AS {{postings texts=own_texts words=own_words}},
scored AS MATERIALIZED {{exact_hits_of postings=own_postings queries=analyze_queries}}
SELECT $n AS n_paragraphs, * FROM (
    {{threshold_quality hits=scored percent=30}}
    UNION ALL {{threshold_quality hits=scored percent=50}}
    UNION ALL {{threshold_quality hits=scored percent=70}}
)
