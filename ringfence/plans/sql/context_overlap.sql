-- with: sound_chunks, logged_hits
WITH sizes AS (
    SELECT request_id, sum(length(line) * copies) AS chars, sum(length(line) * (copies - 1)) AS repeated
    FROM (SELECT request_id, line, count(*) AS copies
          FROM (SELECT request_id, unnest(string_split(chunked_text, chr(10))) AS line FROM logged_hits JOIN sound_chunks USING (chunk_id))
          GROUP BY 1, 2)
    GROUP BY request_id
)
SELECT make_timestamp(epoch_us(replied_at))::DATE AS reply_date, count(*) AS n_replies, coalesce(sum(chars), 0)::BIGINT AS total_chars,
       coalesce(sum(repeated), 0)::BIGINT AS repeated_chars, coalesce(max(chars), 0)::BIGINT AS max_chars
FROM replies LEFT JOIN sizes USING (request_id) GROUP BY 1
