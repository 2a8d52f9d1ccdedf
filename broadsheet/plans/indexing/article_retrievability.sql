SELECT id AS docid, CAST(coalesce(sum(n_requests), 0) AS BIGINT) AS n_requests, count(query) AS n_queries,
       min(rank) AS best_rank
FROM articles LEFT JOIN answer_requests_from_index ON docid = id GROUP BY id
