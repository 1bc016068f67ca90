WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_orders)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(name) AS row_count, count(name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (value = ''), NULL) AS empty_count,
       if(column_type = 'VARCHAR', max(length(value)), NULL)::INTEGER AS max_length
FROM (DESCRIBE purchase_orders)
LEFT JOIN cells ON name = column_name
GROUP BY column_name, column_type
