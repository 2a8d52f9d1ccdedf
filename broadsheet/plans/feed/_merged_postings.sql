WITH own_texts AS MATERIALIZED {{lead_texts articles=merged_articles n=5}},
own_words AS MATERIALIZED {{analysed texts=own_texts}}
SELECT * FROM {{postings texts=own_texts words=own_words}}
