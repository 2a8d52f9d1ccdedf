-- Per author, go through the articles that have an earlier partner and gather those that are dropped.
WITH RECURSIVE contested AS MATERIALIZED (
    SELECT author, id, list(earlier_docid) AS partners,
           row_number() OVER (PARTITION BY author ORDER BY published_date, id) AS place
    FROM republished_title_pairs JOIN articles ON id = later_docid GROUP BY author, published_date, id
), steps AS (
    SELECT author, place, [id] AS dropped FROM contested WHERE place = 1
    UNION ALL
    SELECT c.author, c.place, if(list_has_all(dropped, partners), dropped, list_append(dropped, id))
    FROM steps s JOIN contested c ON c.author = s.author AND c.place = s.place + 1
), suppressors AS (
    SELECT later_docid, first(id ORDER BY published_date, id) AS suppressed_by
    FROM republished_title_pairs JOIN articles ON id = earlier_docid
    WHERE id NOT IN (SELECT dropped[-1] FROM steps) GROUP BY later_docid
)
SELECT id AS docid, suppressed_by IS NULL AS kept, suppressed_by FROM articles LEFT JOIN suppressors ON later_docid = id
