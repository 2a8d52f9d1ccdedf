WITH places AS (
    SELECT docid, term, list(place ORDER BY place) AS positions
    FROM (
        SELECT docid, unnest(terms) AS term, CAST(generate_subscripts(terms, 1) - 1 AS INTEGER) AS place
        FROM document_terms
    )
    GROUP BY docid, term
)
SELECT term, docid, tf, positions, dl, df, occurrences AS cf FROM archive_postings JOIN places USING (docid, term)
