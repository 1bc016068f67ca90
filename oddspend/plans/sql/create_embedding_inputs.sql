SELECT line_id, vendor_name, psg_description, embedding_input_string, NULL::DOUBLE[] AS embedding_output
FROM ${order_texts}
