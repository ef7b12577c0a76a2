-- with: newer_export AS corpus, corpus_texts AS embedded, text_vectors
SELECT corpus.*, CASE WHEN indexed THEN embedding END AS embedding FROM corpus LEFT JOIN text_vectors USING (chunked_text)
