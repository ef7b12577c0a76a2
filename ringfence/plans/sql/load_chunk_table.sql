-- with: csv_records
SELECT path, chunked_text, chunk_id, departments FROM csv_records WHERE export_no = 1 AND well_formed
