-- with: newest_sound_records AS corpus, batch_requests AS asked, answers
SELECT request_id AS question_id, hit_ids, answer, error FROM answers
