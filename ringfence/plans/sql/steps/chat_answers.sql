-- with: sound_chunks AS corpus, parsed_requests AS asked, answers
SELECT * FROM answers
