SELECT *, coalesce(len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64, false) AS usable
FROM embedding_replies
