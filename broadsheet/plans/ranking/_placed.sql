SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, docid) AS place FROM $hits
