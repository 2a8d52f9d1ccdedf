WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT *, first_value(score) OVER (PARTITION BY query ORDER BY place) AS top_score
    FROM compat_hits WHERE place <= 50
), picks AS (
    SELECT query, docid, place, CAST(1 AS DOUBLE) AS gain, [place] AS places, [title] AS titles
    FROM candidates WHERE place = 1
    UNION ALL
    SELECT query, docid, place, gain, list_append(places, place), list_append(titles, title)
    FROM (
        SELECT c.*, p.places, p.titles, 0.7 * c.score / c.top_score
               + 0.3 * list_min([coalesce({{title_distance a=t b=c.title}}, 1) FOR t IN p.titles]) AS gain
        FROM picks p JOIN candidates c USING (query)
        WHERE length(p.places) < 10 AND NOT list_contains(p.places, c.place)
    )
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY round(gain, 9) DESC, place) = 1
)
SELECT query, CAST(length(places) AS INTEGER) AS rank, docid, CAST(place AS INTEGER) AS original_rank, gain FROM picks
