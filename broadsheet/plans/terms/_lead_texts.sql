SELECT docid AS key, title, concat_ws(' ', title, array_to_string(paragraphs, ' ')) AS text
FROM {{leads articles=$articles n=$n}}
