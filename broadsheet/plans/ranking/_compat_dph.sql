{{dph avgdl=(total_terms//n_docs) ratio=(n_docs//(occurrences*uses))}}
