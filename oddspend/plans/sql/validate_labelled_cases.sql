WITH checked AS (
    SELECT case_id, vendor,
           vendor IS NULL AS no_vendor,
           coalesce(list_count(products), 0) = 0 AS no_products,
           list_count(products) < len(products) AS null_item,
           ground_truth IS NULL OR ground_truth NOT IN (0, 1) AS bad_label,
           count(vendor) OVER same_vendor > 1 AS repeated_vendor,
           vendor IS NOT NULL AND ground_truth IN (0, 1)
               AND list_contains(list(ground_truth) OVER same_vendor, 1 - ground_truth) AS conflicting_label
    FROM labelled_vendors
    WINDOW same_vendor AS (PARTITION BY vendor)
)
SELECT case_id, problem, vendor
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (case_id, vendor)) INTO NAME problem VALUE found)
WHERE found
