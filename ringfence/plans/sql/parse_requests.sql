-- with: parsed_requests
SELECT request_id, error, question, n_messages, filtered FROM parsed_requests
