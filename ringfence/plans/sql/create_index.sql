-- with: sound_chunks AS corpus, corpus_texts AS embedded, text_vectors
SELECT path, chunked_text, chunk_id, departments, embedding FROM corpus JOIN text_vectors USING (chunked_text)
