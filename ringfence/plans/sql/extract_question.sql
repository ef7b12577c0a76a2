SELECT conv_id, turn AS last_turn, if(turn IS NULL, NULL, role) AS role, if(turn IS NULL, NULL, text) AS question
FROM conversations AS c QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, text DESC, c.role DESC) = 1
