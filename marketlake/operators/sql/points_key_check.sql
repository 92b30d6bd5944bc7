-- Point keys held by more than one stored row.
SELECT asset_id, data_source_id, ts, count(*) AS n_rows,
       count(DISTINCT close) AS distinct_closes, bool_or(is_deleted) AS any_retracted,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM price_points
GROUP BY asset_id, data_source_id, ts
HAVING count(*) >= 2
