-- The DPH score of a row with tf and dl.
pow(1 - if(tf = dl, 0.99999, tf / dl), 2) / (tf + 1) * (
    tf * if($avgdl * $ratio = 0, CAST('-inf' AS DOUBLE), log2(tf * $avgdl / dl * $ratio))
    + 0.5 * log2(2 * pi() * tf * (1 - if(tf = dl, 0.99999, tf / dl))))
