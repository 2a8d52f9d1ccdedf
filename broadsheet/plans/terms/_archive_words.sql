SELECT * FROM {{analysed texts=archive_texts}}
