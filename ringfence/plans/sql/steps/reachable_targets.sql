-- with: sound_chunks AS corpus, parsed_requests AS asked, visible, verdicts
SELECT request_id, chunk_id FROM verdicts JOIN visible USING (request_id, chunk_id) WHERE relevant
