WITH extents AS (
    SELECT term, CAST(floor(4 * log2(tf + 0.5)) * 256 + floor(4 * log2(dl + 0.5)) AS INTEGER) AS block,
           count(*) AS n_postings, min(tf) AS min_tf, max(tf) AS max_tf, min(dl) AS min_dl, max(dl) AS max_dl,
           greatest(1 - min(tf) / max(dl), 1 - CAST(0.99999 AS DOUBLE)) AS rest,
           log2(max(tf) / min(dl) * max(total_terms) / max(occurrences)) AS surprise
    FROM archive_postings
    GROUP BY term, block
)
SELECT * EXCLUDE (rest, surprise),
       rest * rest * greatest(
           surprise * if(surprise > 0, max_tf / (max_tf + 1), min_tf / (min_tf + 1))
           + greatest(log2(2 * pi() * max_tf * rest), 0) / 2 / (min_tf + 1), 0) AS score_bound
FROM extents
