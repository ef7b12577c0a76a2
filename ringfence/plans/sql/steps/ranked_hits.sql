-- with: visible, searched_texts AS embedded, text_vectors
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, chunk_id) AS rank
FROM (SELECT request_id, chunk_id, round(list_distance(q.embedding, c.embedding) ** 2, 9) AS distance
      FROM visible
      JOIN (SELECT request_id, embedding FROM asked JOIN text_vectors ON chunked_text = question) AS q USING (request_id)
      JOIN (SELECT chunk_id, embedding FROM corpus JOIN text_vectors USING (chunked_text)) AS c USING (chunk_id))
