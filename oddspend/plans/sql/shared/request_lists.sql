WITH classified AS (
    SELECT *,
           CASE WHEN products IS NOT NULL THEN 'array'
                WHEN products_text IS NULL THEN 'missing'
                WHEN regexp_full_match(products_text, printf('\s*\[\s*((%s)\s*(,\s*(%s)\s*)*)?\]\s*', item, item))
                    THEN 'text'
                ELSE 'unreadable' END AS source
    FROM (
        SELECT *, printf('"([^"\\]|%s)*"|''([^''\\]|%s)*''', escaped, escaped) AS item
        FROM (SELECT *, '\\["''\\/bfnrt]|\\u[0-9a-fA-F]{4}' AS escaped FROM judge_requests)
    )
)
SELECT request_id, vendor, source,
       CASE source
           WHEN 'array' THEN [product FOR product IN products IF product IS NOT NULL]
           -- Each quoted item is respelled as a JSON string and then decoded.
           WHEN 'text' THEN [
               json_extract_string(concat('"', array_to_string([
                   CASE WHEN piece = '\''' THEN ''''
                        WHEN starts_with(piece, '\') THEN piece
                        ELSE (to_json(piece)::VARCHAR)[2:-2] END
                   FOR piece IN regexp_extract_all(quoted[2:-2], '\\.|[^\\]+')
               ], ''), '"'), '$')
               FOR quoted IN regexp_extract_all(products_text, item)
           ]
       END AS products
FROM classified
