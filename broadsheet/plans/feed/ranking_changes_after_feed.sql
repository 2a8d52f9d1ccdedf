SELECT query, docid, a.rank AS old_rank, b.rank AS new_rank,
       CASE WHEN a.rank IS NULL THEN 'entered' WHEN b.rank IS NULL THEN 'left'
            WHEN b.rank < a.rank THEN 'up' WHEN b.rank > a.rank THEN 'down' ELSE 'same' END AS movement
FROM rank_documents a FULL JOIN {{compat_search articles=merged_articles}} b USING (query, docid)
