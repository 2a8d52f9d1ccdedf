-- Levenshtein distance over the longer length; null for a null or empty title. The function counts bytes.
CASE WHEN $a = '' OR $b = '' THEN NULL
     WHEN strlen($a || $b) = length($a || $b) THEN levenshtein($a, $b)
     ELSE levenshtein({{single_bytes text=$a a=$a b=$b}}, {{single_bytes text=$b a=$a b=$b}})
END / greatest(length($a), length($b))
