WITH shown AS (
    SELECT query, rank, CAST(generate_subscripts(paragraphs, 1) AS INTEGER) AS paragraph_no,
           regexp_extract_all(unnest(paragraphs), '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS runs
    FROM rank_documents JOIN lead_paragraphs USING (docid)
), pieces AS (
    SELECT query, rank, paragraph_no, generate_subscripts(runs, 1) AS place, unnest(runs) AS piece FROM shown
), wanted AS (
    SELECT DISTINCT query, token, term FROM archive_words JOIN analyze_queries USING (term)
), best AS (
    SELECT p.query, rank, paragraph_no,
           string_agg(if(term IS NULL, piece, '[' || piece || ']'), '' ORDER BY place) AS snippet
    FROM pieces p LEFT JOIN wanted w ON w.query = p.query AND w.token = lower(regexp_extract(piece, '[A-Za-z0-9]+'))
    GROUP BY p.query, rank, paragraph_no HAVING count(term) > 0
    QUALIFY row_number() OVER (
        PARTITION BY p.query, rank ORDER BY count(DISTINCT term) DESC, count(term) DESC, paragraph_no) = 1
)
SELECT query, rank, docid, paragraph_no, snippet FROM rank_documents LEFT JOIN best USING (query, rank)
