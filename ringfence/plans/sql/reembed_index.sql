-- with: sound_chunks AS corpus, corpus_texts_widened AS embedded, text_vectors
SELECT chunk_id, path, departments, embedding FROM corpus JOIN text_vectors USING (chunked_text)
