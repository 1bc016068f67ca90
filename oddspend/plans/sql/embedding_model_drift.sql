WITH repeats AS (
    SELECT strftime(make_timestamp(epoch_us(called_at)), '%Y-%m') AS call_month,
           list_distance(embedding, first(embedding) OVER in_order) AS shift
    FROM ${checked_calls}
    WHERE usable
    WINDOW in_order AS (PARTITION BY input_text ORDER BY called_at, call_id)
    QUALIFY row_number() OVER in_order > 1
)
SELECT call_month, count(*) AS repeat_calls, count(*) FILTER (shift > 1e-9) AS changed,
       avg(shift) AS mean_shift, max(shift) AS max_shift
FROM repeats
GROUP BY call_month
