WITH outcomes AS (
    SELECT CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS request_day, coalesce(shown, 0) AS shown,
           coalesce(query IN (SELECT key FROM request_words), false) AS has_terms
    FROM requests
    LEFT JOIN (SELECT query, count(*) AS shown FROM answer_requests_from_index GROUP BY query) USING (query)
)
SELECT request_day, count(*) AS n_requests, count(*) FILTER (NOT has_terms) AS n_no_terms,
       count(*) FILTER (has_terms AND shown = 0) AS n_no_hits, count(*) FILTER (shown BETWEEN 1 AND 9) AS n_short,
       count(*) FILTER (shown = 10) AS n_full
FROM outcomes GROUP BY request_day
