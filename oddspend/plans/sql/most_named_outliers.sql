SELECT item, row_number() OVER (ORDER BY count(DISTINCT vendor) DESC, item)::INTEGER AS item_rank,
       count(DISTINCT vendor) AS vendor_count
FROM (
    SELECT vendor, trim(lower(unnest(named)), ' ') AS item
    FROM ${vendor_replies}
    WHERE model_version = '1' AND is_outlier = 1
)
WHERE item <> ''
GROUP BY item
QUALIFY item_rank <= 50
