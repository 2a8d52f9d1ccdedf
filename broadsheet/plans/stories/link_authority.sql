WITH RECURSIVE links AS (
    SELECT id, split_part(unnest(regexp_extract_all(content, 'href="([^"]*)"', 1)), '#', 1) AS url
    FROM (SELECT id, unnest([b.content FOR b IN contents IF b.subtype = 'paragraph']) AS content FROM articles)
), edges AS MATERIALIZED (
    SELECT DISTINCT l.id AS sender, a.id AS target
    FROM links l JOIN articles a ON a.article_url = l.url AND a.id <> l.id
), nodes AS MATERIALIZED (
    SELECT id AS docid, (SELECT count(*) FROM edges WHERE target = id) AS in_links,
           (SELECT count(*) FROM edges WHERE sender = id) AS out_links, count(*) OVER () AS n
    FROM articles
), routes AS MATERIALIZED (
    -- A route without weight from every article to itself keeps all articles in every step.
    SELECT sender, target, 1 / out_links AS weight FROM edges JOIN nodes ON docid = sender
    UNION ALL SELECT docid, docid, 0 FROM nodes
), steps AS (
    SELECT 0 AS step, docid, 1 / n AS authority FROM nodes
    UNION ALL
    SELECT step + 1, target,
           0.15 / n + 0.85 * (sum(authority * weight) + sum(sum(if(out_links = 0, authority, 0))) OVER () / n)
    FROM steps JOIN nodes USING (docid) JOIN routes ON sender = docid
    WHERE step < 20 GROUP BY step, target, n
)
SELECT docid, in_links, out_links, authority FROM steps JOIN nodes USING (docid) WHERE step = 20
