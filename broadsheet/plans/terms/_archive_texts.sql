SELECT * FROM {{lead_texts articles=articles n=5}}
