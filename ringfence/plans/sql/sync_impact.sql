-- with: requests_before_and_after AS asked, hits_in_force
SELECT request_id, coalesce(array_to_string(earlier, ','), '') AS before_ids, coalesce(array_to_string(later[:5], ','), '') AS after_ids,
       len(list_intersect(earlier, later[:5])) AS n_kept, len(earlier) - len(list_intersect(earlier, later)) AS n_revoked
FROM (SELECT request_id, coalesce(list(chunk_id ORDER BY rank) FILTER (received_at = '-infinity' AND rank <= 5), []) AS earlier,
             coalesce(list(chunk_id ORDER BY rank) FILTER (received_at = 'infinity'), []) AS later
      FROM hits_in_force GROUP BY request_id)
WHERE earlier != later[:5]
