-- The distinct terms of each query, given its analysed $words.
SELECT key AS query, term, count(*) AS qtf, CAST(sum(count(*)) OVER (PARTITION BY key) AS BIGINT) AS n_terms
FROM $words GROUP BY key, term
