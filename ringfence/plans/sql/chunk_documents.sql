-- with: document_chunks
SELECT path, chunk_no, departments, chunked_text FROM document_chunks
