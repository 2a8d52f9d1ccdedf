-- The pairs of $items (id, author, title, millis) by one author, within a day and with near titles.
WITH usable AS MATERIALIZED (SELECT * FROM $items WHERE author <> '' AND title <> ''),
measured AS MATERIALIZED (
    SELECT a.id AS earlier, b.id AS later, b.millis - a.millis AS gap_ms,
           {{title_distance a=a.title b=b.title}} AS distance
    FROM usable a JOIN usable b ON a.author = b.author AND b.millis BETWEEN a.millis AND a.millis + 86400000
    WHERE (a.millis, a.id) < (b.millis, b.id)
)
SELECT * FROM measured WHERE distance < 0.5
