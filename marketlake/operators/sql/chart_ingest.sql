-- One point per prices entry with a time; volume paired by position.
WITH p AS (SELECT DISTINCT ON (seq) * FROM chart_payloads ORDER BY seq),
bodies AS (
    SELECT * FROM p
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.prices') = 'ARRAY'
),
e AS (
    SELECT seq, asset_id, data_source_id, fetched_at, pos,
           json_extract(body, '$.prices[' || pos || ']') AS price,
           json_extract(body, '$.total_volumes[' || pos || ']') AS vol
    FROM (SELECT *, unnest(range(json_array_length(body, '$.prices')::BIGINT)) AS pos FROM bodies) x
)
SELECT seq, pos::INT AS pos, asset_id, data_source_id,
       make_timestamp(((price ->> '$[0]')::DOUBLE)::BIGINT * 1000) AS ts,
       CASE WHEN json_type(price, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (price ->> '$[1]')::DOUBLE END AS close,
       CASE WHEN json_type(vol, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (vol ->> '$[1]')::DOUBLE END AS volume,
       fetched_at
FROM e
WHERE json_type(price, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
