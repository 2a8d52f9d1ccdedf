SELECT term, coalesce(b.df, 0) AS df, coalesce(b.occurrences, 0) AS cf,
       coalesce(b.df, 0) - coalesce(a.df, 0) AS df_change,
       coalesce(b.occurrences, 0) - coalesce(a.occurrences, 0) AS cf_change
FROM (SELECT DISTINCT term, df, occurrences FROM archive_postings) a
FULL JOIN (SELECT DISTINCT term, df, occurrences FROM merged_postings) b USING (term)
