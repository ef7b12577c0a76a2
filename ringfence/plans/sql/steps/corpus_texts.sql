SELECT chunked_text, 64 AS dimension FROM corpus
