SELECT nullif(path, '') AS path, nullif(chunked_text, '') AS chunked_text,
       nullif(chunk_id, '') AS chunk_id, nullif(departments, '') AS departments
FROM chunks
