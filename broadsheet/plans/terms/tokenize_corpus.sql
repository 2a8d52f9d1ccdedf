SELECT key AS docid, pos, token FROM {{tokens texts=archive_texts}}
