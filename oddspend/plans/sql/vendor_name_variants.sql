SELECT vendor_name, count(*) AS line_count,
       first(vendor_name) OVER alike AS usual_name, first(count(*)) OVER alike AS usual_line_count
FROM embedded_orders
WHERE vendor_name IS NOT NULL
GROUP BY vendor_name
WINDOW alike AS (PARTITION BY trim(lower(vendor_name), ' ') ORDER BY count(*) DESC, vendor_name)
QUALIFY vendor_name <> usual_name
