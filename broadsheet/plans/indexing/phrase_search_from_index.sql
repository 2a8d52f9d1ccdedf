SELECT * FROM phrase_search
