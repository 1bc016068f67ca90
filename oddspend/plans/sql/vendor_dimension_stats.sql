SELECT *, if(std_value = 0, 1, std_value) AS divisor
FROM ${dimension_stats}
