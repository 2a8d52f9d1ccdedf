WITH first_hundred AS MATERIALIZED (SELECT * FROM compat_hits WHERE place <= 100),
verdicts AS MATERIALIZED (
    SELECT h.*, w.rank
    FROM first_hundred h LEFT JOIN {{walk hits=first_hundred k=100 threshold=0.5}} w USING (query, docid)
)
SELECT v.query, CAST(v.place AS INTEGER) AS original_rank, v.docid, v.rank IS NOT NULL AS kept, v.rank AS new_rank,
       arg_min(k.docid, k.place) FILTER ({{title_distance a=k.title b=v.title}} < 0.5) AS suppressed_by
FROM verdicts v
LEFT JOIN verdicts k ON k.query = v.query AND k.place < v.place AND k.rank IS NOT NULL AND v.rank IS NULL
GROUP BY v.query, v.place, v.docid, v.rank
