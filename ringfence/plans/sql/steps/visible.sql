-- The pairs of a valid request in "asked" and a chunk in "corpus" that passes its filter.
SELECT request_id, chunk_id
FROM asked JOIN corpus
  ON (labels IS NULL OR list_contains(labels, departments)) AND (paths IS NULL OR list_contains(paths, path))
 AND (texts IS NULL OR list_contains(texts, chunked_text)) AND (ids IS NULL OR list_contains(ids, chunk_id))
WHERE error IS NULL
