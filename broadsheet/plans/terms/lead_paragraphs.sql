SELECT docid, paragraphs FROM {{leads articles=articles n=5}}
