WITH RECURSIVE links AS MATERIALIZED (
    SELECT earlier_docid AS a, later_docid AS b FROM republished_title_pairs
    UNION ALL SELECT later_docid, earlier_docid FROM republished_title_pairs
), reached AS (
    SELECT id AS docid, id AS member FROM articles
    UNION SELECT docid, b FROM reached JOIN links ON a = member
)
SELECT docid, min(member) AS story_id, count(*) AS story_size FROM reached GROUP BY docid
