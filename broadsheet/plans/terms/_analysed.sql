-- The tokens of $texts that are not stop words, with their terms.
WITH content_words AS MATERIALIZED (
    SELECT * FROM {{tokens texts=$texts}} WHERE token NOT IN (SELECT word FROM stop_words)
)
SELECT key, pos, token, term FROM content_words JOIN {{stems tokens=content_words}} USING (token)
