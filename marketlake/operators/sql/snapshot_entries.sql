-- Every element of every snapshot body that is a JSON array, with its first failed check.
WITH p AS (SELECT DISTINCT ON (seq) * FROM snapshot_payloads ORDER BY seq),
bodies AS (
    SELECT seq, data_source_id, fetched_at, body FROM p
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
e AS (
    SELECT seq, data_source_id, fetched_at, pos, json_extract(body, '$[' || pos || ']') AS e
    FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM bodies) x
)
SELECT seq, data_source_id, fetched_at, pos::INT AS pos,
       CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.id') = 'VARCHAR' THEN e ->> '$.id' END AS asset_id,
       e ->> '$.symbol' AS symbol, e ->> '$.name' AS name,
       CASE WHEN json_type(e, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e ->> '$.market_cap')::DOUBLE END AS market_cap,
       CASE WHEN json_type(e, '$.circulating_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e ->> '$.circulating_supply')::DOUBLE END AS circulating_supply,
       CASE WHEN json_type(e, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e ->> '$.current_price')::DOUBLE END AS current_price,
       CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(e, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
            WHEN json_type(e, '$.symbol') IS DISTINCT FROM 'VARCHAR' THEN 'no_symbol'
            WHEN json_type(e, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'no_name' END AS reason
FROM e
