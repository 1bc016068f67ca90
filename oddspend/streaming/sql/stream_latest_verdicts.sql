SELECT vendor, call_id, called_at, is_outlier, reason, outliers AS outlier_item
FROM ${vendor_replies}
WHERE model_version = '1'
