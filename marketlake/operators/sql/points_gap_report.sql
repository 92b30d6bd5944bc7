-- Gaps of more than three days between consecutive distinct live timestamps of a series.
SELECT asset_id, data_source_id, ts AS gap_start, next_ts AS gap_end,
       (epoch_us(next_ts) - epoch_us(ts)) / 1000000.0 AS gap_seconds
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY asset_id, data_source_id ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT asset_id, data_source_id, ts FROM price_points WHERE NOT is_deleted) d
) x
WHERE next_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(ts) > 259200000000::BIGINT
