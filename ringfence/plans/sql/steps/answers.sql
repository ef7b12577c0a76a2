-- with: ranked_hits
WITH contexts AS (
    SELECT request_id, count(*) AS n_hits, string_agg(chunk_id, ',' ORDER BY rank) AS hit_ids,
           regexp_extract_all(string_agg('Passage: ' || chunked_text || chr(10), '' ORDER BY rank), '[^ \t\r\n]+') AS words
    FROM ranked_hits JOIN corpus USING (chunk_id) WHERE rank <= 5 GROUP BY request_id
)
SELECT request_id, coalesce(n_hits, 0) AS n_hits, CASE WHEN error IS NULL THEN coalesce(hit_ids, '') END AS hit_ids,
       CASE WHEN error IS NULL THEN coalesce(array_to_string(words[1:1500], ' '), '') END AS answer,
       error, coalesce(len(words) > 1500, false) AS truncated
FROM asked LEFT JOIN contexts USING (request_id)
