SELECT * FROM {{analysed texts=request_texts}}
