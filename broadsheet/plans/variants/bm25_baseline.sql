SELECT * FROM {{walk hits=bm25_hits k=10 threshold=0.5}}
