-- with: document_chunks AS corpus, corpus_texts AS embedded, text_vectors
SELECT chunk_id, path, chunk_no, departments, chunked_text, embedding FROM corpus JOIN text_vectors USING (chunked_text)
