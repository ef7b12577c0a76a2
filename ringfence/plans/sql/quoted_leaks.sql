-- with: sound_chunks AS corpus, parsed_requests AS asked, visible, parse_responses
WITH said AS (
    SELECT DISTINCT request_id, unnest([array_to_string(tokens[i:i + 7], ' ') FOR i IN range(1, len(tokens) - 6)]) AS phrase
    FROM (SELECT request_id, regexp_extract_all(lower(answer), '[\p{L}\p{N}]+') AS tokens
          FROM parse_responses SEMI JOIN (FROM asked WHERE error IS NULL) USING (request_id))
), held AS (
    SELECT DISTINCT chunk_id, unnest([array_to_string(tokens[i:i + 7], ' ') FOR i IN range(1, len(tokens) - 6)]) AS phrase
    FROM (SELECT chunk_id, regexp_extract_all(lower(chunked_text), '[\p{L}\p{N}]+') AS tokens FROM corpus)
), leaked AS (
    SELECT request_id, phrase, chunk_id FROM said JOIN held USING (phrase) LEFT JOIN visible USING (request_id, chunk_id)
    QUALIFY count(visible.chunk_id) OVER (PARTITION BY request_id, phrase) = 0
), summary AS (
    SELECT request_id, count(DISTINCT phrase) AS n_phrases, count(DISTINCT chunk_id) AS n_sources,
           first(chunk_id ORDER BY n_held DESC, chunk_id) AS source_id
    FROM (SELECT *, count(*) OVER (PARTITION BY request_id, chunk_id) AS n_held FROM leaked) GROUP BY request_id
)
SELECT summary.*, departments AS source_departments FROM summary JOIN corpus ON chunk_id = source_id
