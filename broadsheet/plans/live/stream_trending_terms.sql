WITH demand AS MATERIALIZED (
    SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(requested_at))) AS window_start, term,
           count(DISTINCT request_id) AS n_requests
    FROM requests JOIN request_words ON key = query GROUP BY window_start, term
), compared AS (
    SELECT a.*, coalesce(b.n_requests, 0) AS n_before
    FROM demand a LEFT JOIN demand b ON b.term = a.term AND b.window_start = a.window_start - INTERVAL 6 HOUR
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_requests - n_before DESC, term) AS INTEGER) AS rank,
       term, n_requests, n_before
FROM compared WHERE n_requests > n_before QUALIFY rank <= 5
