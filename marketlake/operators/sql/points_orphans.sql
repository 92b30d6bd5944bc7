-- Series with an unregistered provider or an asset without versions.
WITH s AS (
    SELECT asset_id, data_source_id, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts
    FROM price_points GROUP BY asset_id, data_source_id
)
SELECT asset_id, data_source_id, 'unknown_provider' AS reason, n_points, first_ts, last_ts FROM s
WHERE data_source_id NOT IN (SELECT data_source_id FROM providers)
UNION ALL
SELECT asset_id, data_source_id, 'unknown_asset', n_points, first_ts, last_ts FROM s
WHERE asset_id NOT IN (SELECT asset_id FROM asset_versions)
