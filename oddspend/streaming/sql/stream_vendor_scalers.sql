SELECT vendor_name, line_count, list(mean_value ORDER BY dim) AS means, list(std_value ORDER BY dim) AS deviations
FROM ${dimension_stats}
GROUP BY vendor_name, line_count
