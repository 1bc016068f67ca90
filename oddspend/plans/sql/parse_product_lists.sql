SELECT *, len(products)::INTEGER AS product_count
FROM ${request_lists}
