WITH described AS (
    SELECT coalesce(source, '') AS source, coalesce(type, '') AS type, title, dl,
           coalesce(length([b FOR b IN contents IF b.subtype = 'paragraph' AND b.content IS NOT NULL]), 0) AS paragraphs
    FROM articles JOIN document_terms ON docid = id
)
SELECT source, type, count(*) AS n_articles, count(*) FILTER (coalesce(title, '') = '') AS n_untitled,
       count(*) FILTER (paragraphs = 0) AS n_without_paragraphs, count(*) FILTER (paragraphs > 5) AS n_cut,
       count(*) FILTER (dl = 0) AS n_unsearchable, avg(dl) AS mean_dl, max(dl) AS max_dl
FROM described GROUP BY source, type
