WITH page AS MATERIALIZED {{walk hits=$hits k=10 threshold=($percent/100)}}
SELECT $percent AS threshold_percent, CAST(coalesce(sum(n_results), 0) AS BIGINT) AS n_results,
       avg(precision_10) AS mean_precision_10, avg(ndcg_10) AS mean_ndcg_10
FROM {{quality results=page}}
