WITH dated AS (
    SELECT id AS docid, CAST(date_trunc('month', epoch_ms(published_date)) AS DATE) AS month_start,
           count(*) OVER (PARTITION BY month_start) AS n_articles
    FROM articles WHERE published_date <> 0
)
SELECT query, month_start, count(*) AS n_hits, count(*) / n_articles AS share, arg_min(docid, place) AS best_docid
FROM exact_hits JOIN dated USING (docid) GROUP BY query, month_start, n_articles
