-- $text with each distinct character of $a and $b replaced by a one-byte character of its own.
translate($text, array_to_string(list_sort(list_distinct(string_split($a || $b, ''))), ''),
          array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], ''))
