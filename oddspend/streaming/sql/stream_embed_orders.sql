SELECT DISTINCT line_id, loaded_at, embedding_input_string, embedding AS embedding_output
FROM ${order_texts}
LEFT JOIN ${latest_vectors} ON input_text = embedding_input_string
