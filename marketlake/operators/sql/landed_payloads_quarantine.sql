-- Payload rows whose body is null, not JSON, or of the wrong shape.
WITH s AS (SELECT DISTINCT ON (seq) * FROM snapshot_payloads ORDER BY seq),
     c AS (SELECT DISTINCT ON (seq) * FROM chart_payloads ORDER BY seq)
SELECT 'snapshot_payloads' AS source_table, seq, data_source_id, fetched_at,
       CASE WHEN body IS NULL THEN 'null_body' WHEN NOT json_valid(body) THEN 'bad_json' ELSE 'wrong_shape' END AS reason
FROM s WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
UNION ALL
SELECT 'chart_payloads', seq, data_source_id, fetched_at,
       CASE WHEN body IS NULL THEN 'null_body' WHEN NOT json_valid(body) THEN 'bad_json' ELSE 'wrong_shape' END
FROM c WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
