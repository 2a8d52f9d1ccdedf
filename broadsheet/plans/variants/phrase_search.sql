WITH phrases AS {{term_lists texts=batch_texts words=batch_words}},
counted AS MATERIALIZED (
    SELECT h.*, length([i FOR i IN range(1, d.dl - p.dl + 2)
                        IF if(d.terms[i] = p.terms[1], d.terms[i:i + p.dl - 1] = p.terms, false)]) AS n_occurrences
    FROM exact_hits h JOIN document_terms d USING (docid) JOIN phrases p ON p.key = h.query
), matching AS (
    SELECT * FROM counted WHERE n_occurrences > 0
)
SELECT w.*, n_occurrences FROM {{walk hits=matching k=10 threshold=0.5}} w JOIN matching USING (query, docid)
