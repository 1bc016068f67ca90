WITH RECURSIVE numbered AS (
    SELECT vendor_name AS vendor, psg_description AS product, length(psg_description) AS size,
           row_number() OVER (PARTITION BY vendor_name ORDER BY psg_description) AS place
    FROM (SELECT DISTINCT vendor_name, psg_description FROM purchase_orders)
    WHERE vendor_name IS NOT NULL AND psg_description IS NOT NULL
), packed AS (
    SELECT vendor, product, place, 1 AS batch_no, size AS filled FROM numbered WHERE place = 1
    UNION ALL
    SELECT item.vendor, item.product, item.place,
           if(filled + 1 + size > 2000, batch_no + 1, batch_no),
           if(filled + 1 + size > 2000, size, filled + 1 + size)
    FROM packed
    JOIN numbered item ON item.vendor = packed.vendor AND item.place = packed.place + 1
)
SELECT vendor, batch_no, list(product ORDER BY place) AS products, max(filled)::INTEGER AS text_length
FROM packed
GROUP BY vendor, batch_no
