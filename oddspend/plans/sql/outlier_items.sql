SELECT vendor,
       unnest(if(len(outliers) > 0, generate_series(1, len(outliers)), [0]))::INTEGER AS item_no,
       unnest(if(len(outliers) > 0, outliers, [NULL])) AS item,
       is_outlier
FROM ${vendor_replies}
WHERE model_version = '1'
