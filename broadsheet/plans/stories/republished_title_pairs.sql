WITH dated AS (SELECT id, author, title, published_date AS millis FROM articles WHERE published_date <> 0)
SELECT earlier AS earlier_docid, later AS later_docid, gap_ms, distance FROM {{close_pairs items=dated}}
