-- Assets whose visible version differs between 2025-01-01 and 2025-12-01.
WITH a AS (SELECT asset_id, version_no FROM ({{versions_at|at=TIMESTAMPTZ '2025-01-01 00:00:00+00'}}) v WHERE NOT is_deleted),
     b AS (SELECT asset_id, version_no FROM ({{versions_at|at=TIMESTAMPTZ '2025-12-01 00:00:00+00'}}) v WHERE NOT is_deleted)
SELECT coalesce(a.asset_id, b.asset_id) AS asset_id,
       a.version_no AS version_at_t1, b.version_no AS version_at_t2,
       CASE WHEN a.version_no IS NULL THEN 'added'
            WHEN b.version_no IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b USING (asset_id)
WHERE a.version_no IS DISTINCT FROM b.version_no
