-- with: csv_records
SELECT *, chunk_id IS NOT NULL AND chunked_text IS NOT NULL AND count(*) OVER (PARTITION BY chunk_id) = 1 AS indexed
FROM (SELECT path, chunked_text, chunk_id, departments, count(*) AS n_copies
      FROM csv_records WHERE export_no = 2 AND well_formed GROUP BY ALL)
