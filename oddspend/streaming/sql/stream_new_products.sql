SELECT vendor_name, psg_description, line_id AS first_line_id, loaded_at AS first_loaded_at,
       NOT EXISTS (FROM embedded_orders known WHERE known.vendor_name = orders.vendor_name) AS new_vendor
FROM purchase_orders orders
ANTI JOIN embedded_orders USING (vendor_name, psg_description)
WHERE vendor_name IS NOT NULL AND psg_description IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor_name, psg_description ORDER BY loaded_at, line_id) = 1
