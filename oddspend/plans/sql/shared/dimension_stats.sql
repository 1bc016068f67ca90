SELECT vendor_name, dim, count(*) AS line_count,
       if(abs(avg(value)) < 1e-9, 0, avg(value)) AS mean_value,
       if(stddev_pop(value) < 1e-9, 0, stddev_pop(value)) AS std_value
FROM ${vector_values}
GROUP BY vendor_name, dim
