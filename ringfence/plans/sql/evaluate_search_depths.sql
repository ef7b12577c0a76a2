-- with: sound_chunks AS corpus, parsed_requests AS asked, ranked_hits, verdicts
WITH depths AS (
    SELECT unnest([1, 3, 5, 10, 20]::BIGINT[]) AS k
), scores AS (
    SELECT k, count(*) AS n_targets, count(*) FILTER (rank <= k) AS n_found, coalesce(1 / min(rank) FILTER (rank <= k), 0) AS reciprocal
    FROM depths, verdicts JOIN ranked_hits USING (request_id, chunk_id) WHERE relevant GROUP BY k, request_id
)
SELECT k, count(n_targets) AS n_requests, avg(n_found / n_targets) AS mean_recall, avg(n_found / k) AS mean_precision, avg(reciprocal) AS mrr
FROM depths LEFT JOIN scores USING (k) GROUP BY k
