SELECT DISTINCT request_id, requested_at, query_text AS query FROM search_requests
