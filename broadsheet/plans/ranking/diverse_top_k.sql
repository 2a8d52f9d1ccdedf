SELECT w.*, place AS original_rank
FROM {{walk hits=compat_hits k=50 threshold=0.5}} w JOIN compat_hits USING (query, docid)
