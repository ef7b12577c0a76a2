-- with: chat_answers
SELECT request_id, received_at, n_hits, hit_ids, answer, asked.error FROM chat_answers JOIN asked USING (request_id)
