SELECT chunked_text, 128 AS dimension FROM corpus
