-- Each article and term of a corpus with all their statistics, given its $texts and their analysed $words.
SELECT key AS docid, title, term, tf,
       CAST(sum(tf) OVER (PARTITION BY key) AS BIGINT) AS dl,
       count(*) OVER (PARTITION BY term) AS df,
       CAST(sum(tf) OVER (PARTITION BY term) AS BIGINT) AS occurrences,
       (SELECT count(*) FROM $texts) AS n_docs,
       (SELECT count(*) FROM $words) AS total_terms
FROM (SELECT key, term, count(*) AS tf FROM $words GROUP BY key, term) JOIN $texts USING (key)
