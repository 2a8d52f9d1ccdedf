SELECT term, count(tf) AS df, CAST(coalesce(sum(tf), 0) AS BIGINT) AS occurrences,
       (SELECT count(*) FROM merged_articles) AS n_docs,
       (SELECT CAST(coalesce(sum(tf), 0) AS BIGINT) FROM merged_postings) AS total_terms
FROM batch_uses LEFT JOIN merged_postings USING (term) GROUP BY term
