SELECT vendor_name, count(*) AS line_count, count(*) FILTER (usable) AS usable_lines,
       count(DISTINCT embedding_output) FILTER (usable) AS distinct_vectors,
       CASE WHEN usable_lines = 0 THEN 'no_vectors'
            WHEN usable_lines = 1 THEN 'single_line'
            WHEN distinct_vectors <= 3 THEN 'exact_fit'
            ELSE 'scorable' END AS coverage
FROM ${checked_lines}
WHERE vendor_name IS NOT NULL
GROUP BY vendor_name
