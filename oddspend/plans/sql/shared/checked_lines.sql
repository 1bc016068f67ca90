SELECT *,
       coalesce(len(embedding_output) = 64 AND len([x FOR x IN embedding_output IF isfinite(x)]) = 64, false)
           AS usable
FROM embedded_orders
