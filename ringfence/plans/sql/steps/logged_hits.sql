-- with: replies
SELECT * FROM (SELECT request_id, replied_at, status_code, unnest(hit_ids) AS chunk_id, generate_subscripts(hit_ids, 1) AS rank FROM replies)
WHERE chunk_id IS NOT NULL
