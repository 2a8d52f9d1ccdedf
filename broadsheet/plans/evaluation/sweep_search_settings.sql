{{paragraph_quality n=1}} UNION ALL {{paragraph_quality n=5}} UNION ALL {{paragraph_quality n=20}}
