-- with: sound_chunks AS corpus, batch_requests AS asked, answers
SELECT question_id, department, hit_ids, answer, error FROM answers JOIN batch_questions ON question_id = request_id
