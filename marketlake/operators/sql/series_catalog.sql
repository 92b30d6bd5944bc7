-- Per series: live and retracted counts, live span, last ingestion.
SELECT asset_id, data_source_id,
       count(*) FILTER (WHERE NOT is_deleted) AS live_points,
       count(*) FILTER (WHERE is_deleted) AS retracted_points,
       min(ts) FILTER (WHERE NOT is_deleted) AS first_ts,
       max(ts) FILTER (WHERE NOT is_deleted) AS last_ts,
       max(ingested_at) AS last_ingested_at
FROM price_points
GROUP BY asset_id, data_source_id
