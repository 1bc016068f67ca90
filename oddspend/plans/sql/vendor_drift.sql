WITH centres AS (
    SELECT vendor_name, date_trunc('quarter', make_timestamp(epoch_us(ordered_at)))::DATE AS quarter_start, dim,
           count(*) AS line_count, avg(value) AS centre
    FROM ${vector_values}
    WHERE ordered_at IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT *, lag(quarter_start) OVER quarters AS previous_quarter, centre - lag(centre) OVER quarters AS step
    FROM centres
    WINDOW quarters AS (PARTITION BY vendor_name, dim ORDER BY quarter_start)
)
SELECT vendor_name, quarter_start, line_count, previous_quarter,
       if(sqrt(sum(step * step)) < 1e-9, 0, sqrt(sum(step * step))) AS shift
FROM moves
GROUP BY ALL
