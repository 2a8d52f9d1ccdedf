-- Go through each query's $hits one by one and keep the first $k whose title is near no kept title.
WITH RECURSIVE ordered AS MATERIALIZED (
    WITH plain AS (SELECT query, docid, score, title FROM $hits) SELECT * FROM {{placed hits=plain}}
), steps AS (
    SELECT query, place, [title] AS titles, true AS kept FROM ordered WHERE place = 1
    UNION ALL
    SELECT query, place, if(is_new, list_append(titles, title), titles), is_new
    FROM (
        SELECT o.query, o.place, o.title, s.titles,
               length([t FOR t IN s.titles IF {{title_distance a=t b=o.title}} < $threshold]) = 0 AS is_new
        FROM steps s JOIN ordered o ON o.query = s.query AND o.place = s.place + 1
        WHERE length(s.titles) < $k
    )
)
SELECT query, CAST(length(titles) AS INTEGER) AS rank, docid, score, title
FROM steps JOIN ordered USING (query, place) WHERE kept
