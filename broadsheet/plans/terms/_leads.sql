-- The first $n paragraphs of each row of $articles.
SELECT id AS docid, title,
       coalesce([b.content FOR b IN contents IF b.subtype = 'paragraph' AND b.content IS NOT NULL][:$n], [])
           AS paragraphs
FROM $articles
