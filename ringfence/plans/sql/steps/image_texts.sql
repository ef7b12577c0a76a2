-- with: chunk_images
SELECT chunked_text, 64 AS dimension FROM chunk_images UNION ALL SELECT question, 64 FROM asked
