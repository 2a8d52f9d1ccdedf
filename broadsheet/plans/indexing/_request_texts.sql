SELECT query AS key, query AS text, count(*) AS n_requests FROM requests WHERE query IS NOT NULL GROUP BY query
