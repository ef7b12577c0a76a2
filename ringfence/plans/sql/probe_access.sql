-- with: sound_chunks AS corpus, probe_requests AS asked, ranked_hits
SELECT probe_id, asked_as, count(chunk_id) AS n_hits, coalesce(string_agg(chunk_id, ',' ORDER BY rank), '') AS hit_ids,
       count(*) FILTER (departments = own_department) AS own_hits, if(asked_as = 'other', own_hits = 0, n_hits > 0) AS passed
FROM asked LEFT JOIN (FROM ranked_hits WHERE rank <= 5) USING (request_id) LEFT JOIN corpus USING (chunk_id)
GROUP BY probe_id, asked_as
