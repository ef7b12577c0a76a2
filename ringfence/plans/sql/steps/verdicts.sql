SELECT request_id, chunk_id, relevant FROM relevance_votes WHERE relevant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, chunk_id ORDER BY voted_at DESC, vote_id DESC) = 1
