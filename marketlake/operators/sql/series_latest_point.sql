-- The last live point of every series.
SELECT asset_id, data_source_id, ts, close, volume, ingested_at
FROM ({{live_series}}) s
WHERE pos = n - 1
