-- with: sound_chunks
SELECT if(departments = 'HR', 'equals', 'in') AS filter_name, chunk_id AS primary_key, chunked_text AS chunk_text, path AS document_uri
FROM sound_chunks WHERE departments IN ('HR', 'Finance', 'IT/Ops', '007', '*')
