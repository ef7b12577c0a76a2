-- with: chat_answers
SELECT request_id, n_hits, hit_ids, answer, error FROM chat_answers
