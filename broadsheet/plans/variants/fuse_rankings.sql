WITH fused AS (
    SELECT query, docid, title, sum(1 / (60 + place)) AS score
    FROM (SELECT * FROM exact_hits UNION ALL SELECT * FROM bm25_hits) WHERE place <= 100 GROUP BY query, docid, title
)
SELECT * FROM {{walk hits=fused k=10 threshold=0.5}}
