-- with: sound_chunks AS corpus, restricted_requests AS asked, answers
SELECT request_id, n_hits, hit_ids, answer, error FROM answers
