-- Last finite live close of each series and UTC day.
SELECT asset_id, data_source_id, CAST(ts AS DATE) AS day, close
FROM price_points
WHERE NOT is_deleted AND isfinite(close)
QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, CAST(ts AS DATE)
                           ORDER BY ts DESC, ingested_at DESC, close DESC) = 1
