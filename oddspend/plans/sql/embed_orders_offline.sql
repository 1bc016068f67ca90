WITH digested AS (
    SELECT line_id, embedding_input_string,
           [('0x' || md5(lower(token))[1:7])::INTEGER
            FOR token IN regexp_extract_all(embedding_input_string, '[A-Za-z0-9]+')] AS digests
    FROM ${order_texts}
)
SELECT line_id, embedding_input_string,
       CASE WHEN embedding_input_string IS NOT NULL THEN [
           coalesce(list_sum([1 - 2 * (digest % 2) FOR digest IN digests IF digest // 16 % 64 = place]), 0)::DOUBLE
           FOR place IN range(64)
       ] END AS embedding_output
FROM digested
