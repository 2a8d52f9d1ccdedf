WITH first_hundred AS MATERIALIZED (SELECT * FROM rank_results WHERE rank <= 100),
measured AS MATERIALIZED (
    SELECT a.query, CAST(a.rank AS INTEGER) AS higher_rank, CAST(b.rank AS INTEGER) AS lower_rank,
           a.docid AS higher_docid, b.docid AS lower_docid, {{title_distance a=a.title b=b.title}} AS distance
    FROM first_hundred a JOIN first_hundred b ON a.query = b.query AND a.rank < b.rank
)
SELECT * FROM measured WHERE distance < 0.5
