SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM vector_queries
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
