SELECT *, vendor_name || '_' || psg_description AS embedding_input_string
FROM purchase_orders
