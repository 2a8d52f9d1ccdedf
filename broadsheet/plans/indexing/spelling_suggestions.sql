WITH missing AS (
    SELECT token, count(DISTINCT request_id) AS n_requests
    FROM request_words JOIN requests ON key = query
    WHERE term NOT IN (SELECT term FROM archive_words) GROUP BY token
), known AS (
    SELECT token AS suggestion, count(*) AS occurrences FROM archive_words GROUP BY token
), best AS (
    SELECT token, suggestion, CAST(levenshtein(token, suggestion) AS INTEGER) AS distance
    FROM missing JOIN known ON length(suggestion) BETWEEN length(token) - 2 AND length(token) + 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY distance, occurrences DESC, suggestion) = 1
)
SELECT token, n_requests, suggestion, distance FROM missing LEFT JOIN best USING (token)
