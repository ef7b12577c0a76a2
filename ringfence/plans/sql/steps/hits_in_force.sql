-- with: image_texts AS embedded, text_vectors
-- All visible chunks of each request in "asked", ranked as they stood at its received_at.
WITH states AS (
    SELECT received_at, chunk_id, change_id, commit_version
    FROM (SELECT DISTINCT received_at FROM asked) JOIN chunk_images ON committed_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY received_at, chunk_id ORDER BY commit_version DESC, change_id DESC) = 1 AND alive
), images AS (
    SELECT DISTINCT ON (chunk_id, change_id) * FROM chunk_images JOIN text_vectors USING (chunked_text)
), scored AS (
    SELECT request_id, received_at, c.chunk_id, c.change_id, round(list_distance(q.embedding, c.embedding) ** 2, 9) AS distance
    FROM asked JOIN text_vectors AS q ON q.chunked_text = question
    JOIN states USING (received_at)
    JOIN images AS c ON c.chunk_id = states.chunk_id AND c.change_id IS NOT DISTINCT FROM states.change_id
    WHERE (labels IS NULL OR list_contains(labels, departments)) AND (paths IS NULL OR list_contains(paths, path))
      AND (texts IS NULL OR list_contains(texts, c.chunked_text)) AND (ids IS NULL OR list_contains(ids, c.chunk_id))
)
SELECT *, row_number() OVER (PARTITION BY request_id, received_at ORDER BY distance, chunk_id) AS rank FROM scored
