-- with: current_chunks AS corpus, corpus_texts AS embedded, text_vectors
SELECT path, chunked_text, chunk_id, departments, embedding, last_version FROM corpus JOIN text_vectors USING (chunked_text)
