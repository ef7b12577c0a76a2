-- with: write_chunk_table AS corpus, corpus_texts AS embedded, text_vectors
SELECT md5(chunked_text) AS text_hash, n_tokens, embedding FROM text_vectors
