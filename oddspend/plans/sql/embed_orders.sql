SELECT orders.*, embedding AS embedding_output
FROM ${order_texts} orders
LEFT JOIN ${latest_vectors} ON input_text = embedding_input_string
