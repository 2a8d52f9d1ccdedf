WITH measured AS MATERIALIZED (
    SELECT 'compat' AS mode, * FROM {{quality results=rank_documents}}
    UNION ALL SELECT 'exact', * FROM {{quality results=rank_documents_exact}}
    UNION ALL SELECT 'bm25', * FROM {{quality results=bm25_baseline}}
), paired AS (
    SELECT m.*, round(m.ndcg_10 - b.ndcg_10, 12) AS gain
    FROM measured m JOIN measured b ON b.query = m.query AND b.mode = 'compat'
)
SELECT mode, count(*) AS n_queries, avg(precision_10) AS mean_precision_10, avg(ndcg_10) AS mean_ndcg_10,
       count(*) FILTER (gain > 0) AS n_better, count(*) FILTER (gain < 0) AS n_worse,
       avg(gain) / nullif(stddev_samp(gain) / sqrt(count(*)), 0) AS t_statistic
FROM paired GROUP BY mode
