-- Every live point with its position in its series.
SELECT asset_id, data_source_id, ts, close, volume, ingested_at, pos
FROM ({{live_series}}) s
