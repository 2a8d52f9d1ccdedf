SELECT * FROM {{analysed texts=delivery_texts}}
