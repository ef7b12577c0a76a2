-- with: verdicts, logged_hits
SELECT request_id, count(DISTINCT chunk_id) AS n_relevant, count(DISTINCT chunk_id) FILTER (rank <= 5) AS n_found,
       n_found / n_relevant AS recall_at_5, n_found / 5 AS precision_at_5,
       coalesce(1 / min(rank) FILTER (rank <= 5), 0) AS reciprocal_rank
FROM verdicts LEFT JOIN logged_hits USING (request_id, chunk_id) WHERE relevant GROUP BY request_id
