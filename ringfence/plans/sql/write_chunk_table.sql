SELECT * FROM chunks
