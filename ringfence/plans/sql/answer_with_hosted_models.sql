-- with: answer_requests
SELECT * FROM answer_requests
