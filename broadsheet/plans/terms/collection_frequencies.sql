SELECT DISTINCT term, occurrences, uses AS batch_uses, occurrences * uses AS cf
FROM archive_postings JOIN batch_uses USING (term)
