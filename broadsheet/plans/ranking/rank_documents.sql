SELECT * FROM {{walk hits=compat_hits k=10 threshold=0.5}}
