-- with: sound_chunks, logged_hits, parse_responses
WITH sources AS (
    SELECT request_id, flatten(list(regexp_extract_all(lower(chunked_text), '[\p{L}\p{N}]+'))) AS offered
    FROM logged_hits JOIN sound_chunks USING (chunk_id) GROUP BY request_id
)
SELECT request_id, len(said) AS n_tokens, len([t FOR t IN said IF list_contains(offered, t)]) AS n_grounded,
       n_grounded / nullif(n_tokens, 0) AS grounded_share
FROM (SELECT request_id, list_distinct(regexp_extract_all(lower(answer), '[\p{L}\p{N}]+')) AS said FROM parse_responses WHERE answer IS NOT NULL)
LEFT JOIN sources USING (request_id)
