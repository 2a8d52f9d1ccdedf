-- Apply the one of $rules with the longest matching suffix, if the rest of the word has a measure above 0.
SELECT token, if(regexp_matches(left(word, -length(suffix)), '[aeiouy][^aeiouy]'),
                 left(word, -length(suffix)) || replacement, word) AS word
FROM $words LEFT JOIN $rules ON ends_with(word, suffix)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(suffix) DESC) = 1
