-- Every live point with the visible version at its ts.
WITH keys AS (SELECT DISTINCT asset_id, ts FROM price_points WHERE NOT is_deleted),
cand AS (
    SELECT k.asset_id, k.ts, v.version_no, v.symbol, v.instrument_class, v.region_of_origin, v.is_deleted
    FROM keys k JOIN asset_versions v ON v.asset_id = k.asset_id
    WHERE v.valid_from <= k.ts AND (v.valid_to IS NULL OR v.valid_to > k.ts)
), pick AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id, ts ORDER BY version_no DESC) AS rn FROM cand) x
    WHERE rn = 1 AND NOT is_deleted
)
SELECT p.asset_id, p.data_source_id, p.ts, p.close,
       k.version_no, k.symbol, k.instrument_class, k.region_of_origin
FROM price_points p LEFT JOIN pick k ON k.asset_id = p.asset_id AND k.ts = p.ts
WHERE NOT p.is_deleted
