SELECT input_text, embedding
FROM ${checked_calls}
WHERE usable
QUALIFY row_number() OVER (PARTITION BY input_text ORDER BY called_at DESC, call_id DESC) = 1
