SELECT chunked_text, 64 AS dimension FROM corpus UNION ALL SELECT question, 64 FROM asked
