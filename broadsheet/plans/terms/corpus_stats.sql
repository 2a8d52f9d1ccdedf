SELECT count(*) AS n_docs, CAST(coalesce(sum(dl), 0) AS BIGINT) AS total_terms,
       CAST(sum(dl) // nullif(count(*), 0) AS BIGINT) AS avgdl, avg(dl) AS avgdl_exact
FROM document_terms
