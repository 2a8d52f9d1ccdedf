SELECT * FROM {{walk hits=exact_hits k=10 threshold=0.5}}
