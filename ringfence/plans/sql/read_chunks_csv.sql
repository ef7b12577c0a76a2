-- with: csv_records
SELECT path, chunked_text, chunk_id, departments, file_name FROM csv_records WHERE well_formed
