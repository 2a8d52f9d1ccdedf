-- The measures of $results for each query that has a relevant article.
WITH ideal AS (
    SELECT query, count(*) FILTER (label >= 1) AS n_relevant,
           sum((pow(2, label) - 1) / log2(place + 1)) FILTER (place <= 10) AS best
    FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY label DESC) AS place FROM relevance_labels)
    GROUP BY query HAVING n_relevant > 0
)
SELECT query, n_relevant, CAST(count(label) AS INTEGER) AS n_judged, count(*) FILTER (label >= 1) / 10 AS precision_10,
       coalesce(1 / min(rank) FILTER (label >= 1), 0) AS reciprocal_rank,
       coalesce(sum((pow(2, label) - 1) / log2(rank + 1)), 0) / best AS ndcg_10, count(rank) AS n_results
FROM ideal LEFT JOIN (SELECT * FROM $results LEFT JOIN relevance_labels USING (query, docid)) USING (query)
GROUP BY query, n_relevant, best
