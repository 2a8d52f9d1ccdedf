WITH own_texts AS MATERIALIZED (
    SELECT id AS key, title, array_to_string([
        regexp_replace(piece, '<[^>]*>', ' ', 'g') FOR piece IN list_concat(
            [title], [b.content FOR b IN contents IF b.subtype = 'paragraph'], [b.fullcaption FOR b IN contents])
    ], ' ') AS text
    FROM articles
), own_words AS MATERIALIZED {{analysed texts=own_texts}},
own_postings AS {{postings texts=own_texts words=own_words}},
scored AS {{exact_hits_of postings=own_postings queries=analyze_queries}}
SELECT * FROM {{walk hits=scored k=10 threshold=0.5}}
