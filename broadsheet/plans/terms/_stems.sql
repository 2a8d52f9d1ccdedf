-- Porter's 1980 rules for each distinct token of $tokens. A y that acts as a consonant is written Y meanwhile,
-- so "measure above 0" is one vowel-consonant pair and "above 1" is two.
WITH marked AS MATERIALIZED (
    SELECT token, regexp_replace(regexp_replace(token, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g') AS word
    FROM (SELECT DISTINCT token FROM $tokens)
), step_1a AS MATERIALIZED (
    SELECT token, CASE WHEN word LIKE '%sses' OR word LIKE '%ies' THEN left(word, -2)
                       WHEN word LIKE '%s' AND word NOT LIKE '%ss' THEN left(word, -1)
                       ELSE word END AS word
    FROM marked
), step_1b AS MATERIALIZED (
    SELECT token, CASE WHEN word LIKE '%eed'
                           THEN if(regexp_matches(word, '[aeiouy][^aeiouy].*eed$'), left(word, -1), word)
                       WHEN rest = word OR NOT regexp_matches(rest, '[aeiouy]') THEN word
                       WHEN regexp_matches(rest, '(at|bl|iz)$') THEN rest || 'e'
                       WHEN rest[-1] = rest[-2] AND regexp_matches(rest, '[^aeiouylsz]$') THEN left(rest, -1)
                       WHEN regexp_matches(rest, '^[^aeiouy]+[aeiouy][^aeiouywxY]$') THEN rest || 'e'
                       ELSE rest END AS word
    FROM (SELECT *, regexp_replace(word, '(ed|ing)$', '') AS rest FROM step_1a)
), step_1c AS MATERIALIZED (
    SELECT token, regexp_replace(word, '([aeiouy].*)[yY]$', '\1i') AS word FROM step_1b
), rules_2(suffix, replacement) AS (
    VALUES ('ational', 'ate'), ('tional', 'tion'), ('enci', 'ence'), ('anci', 'ance'), ('izer', 'ize'),
           ('abli', 'able'), ('alli', 'al'), ('entli', 'ent'), ('eli', 'e'), ('ousli', 'ous'),
           ('ization', 'ize'), ('ation', 'ate'), ('ator', 'ate'), ('alism', 'al'), ('iveness', 'ive'),
           ('fulness', 'ful'), ('ousness', 'ous'), ('aliti', 'al'), ('iviti', 'ive'), ('biliti', 'ble')
), rules_3(suffix, replacement) AS (
    VALUES ('icate', 'ic'), ('ative', ''), ('alize', 'al'), ('iciti', 'ic'), ('ical', 'ic'), ('ful', ''), ('ness', '')
), step_2 AS MATERIALIZED {{suffix_step words=step_1c rules=rules_2}},
step_3 AS MATERIALIZED {{suffix_step words=step_2 rules=rules_3}},
step_4 AS MATERIALIZED (
    SELECT token, if(regexp_matches(rest, '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]')
                     AND NOT regexp_matches(word, '[^st]ion$'), rest, word) AS word
    FROM (
        SELECT *, regexp_replace(
            word, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize)$', '') AS rest
        FROM step_3
    )
), step_5a AS MATERIALIZED (
    SELECT token, if(regexp_matches(word, '[aeiouy][^aeiouy].*e$')
                     AND NOT regexp_matches(word, '^[^aeiouy]+[aeiouy][^aeiouywxY]e$'), left(word, -1), word) AS word
    FROM step_4
)
SELECT token, CASE WHEN length(token) < 3 THEN token
                   WHEN word LIKE '%ll' AND regexp_matches(word, '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]')
                       THEN lower(left(word, -1))
                   ELSE lower(word) END AS term
FROM step_5a
