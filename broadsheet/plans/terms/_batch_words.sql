SELECT * FROM {{analysed texts=batch_texts}}
