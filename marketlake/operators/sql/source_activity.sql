-- Per provider id seen anywhere: registration, series, points, span, versions.
WITH ids AS (
    SELECT data_source_id FROM providers
    UNION SELECT data_source_id FROM price_points
    UNION SELECT source_id FROM asset_versions WHERE source_id IS NOT NULL
), p AS (
    SELECT data_source_id, count(DISTINCT asset_id) AS series,
           count(*) FILTER (WHERE NOT is_deleted) AS live_points,
           count(*) FILTER (WHERE is_deleted) AS retracted_points,
           min(ts) FILTER (WHERE NOT is_deleted) AS first_ts,
           max(ts) FILTER (WHERE NOT is_deleted) AS last_ts,
           max(ingested_at) AS last_ingested_at
    FROM price_points GROUP BY data_source_id
), v AS (
    SELECT source_id AS data_source_id, count(*) AS asset_versions
    FROM asset_versions WHERE source_id IS NOT NULL GROUP BY source_id
)
SELECT ids.data_source_id,
       ids.data_source_id IN (SELECT data_source_id FROM providers) AS registered,
       coalesce(p.series, 0) AS series,
       coalesce(p.live_points, 0) AS live_points,
       coalesce(p.retracted_points, 0) AS retracted_points,
       p.first_ts, p.last_ts, p.last_ingested_at,
       coalesce(v.asset_versions, 0) AS asset_versions
FROM ids LEFT JOIN p USING (data_source_id) LEFT JOIN v USING (data_source_id)
