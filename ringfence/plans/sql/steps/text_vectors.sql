-- The stand-in embedding of each distinct chunked_text in "embedded".
SELECT chunked_text, len(slots) AS n_tokens, [n / greatest(norm, 1) FOR n IN counts] AS embedding
FROM (SELECT *, sqrt(list_sum([n * n FOR n IN counts])) AS norm
      FROM (SELECT *, [len([s FOR s IN slots IF s = slot]) FOR slot IN range(dimension)] AS counts
            FROM (SELECT *, [('0x' || md5(token)[1:8])::BIGINT % dimension
                             FOR token IN regexp_extract_all(lower(chunked_text), '[\p{L}\p{N}]+')] AS slots
                  FROM (SELECT DISTINCT chunked_text, dimension FROM embedded WHERE chunked_text IS NOT NULL))))
