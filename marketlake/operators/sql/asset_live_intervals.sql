-- Maximal live intervals per asset (overlapping or touching intervals merge).
WITH live AS (
    SELECT asset_id, valid_from AS f, coalesce(valid_to, TIMESTAMPTZ '294000-01-01 00:00:00+00') AS t
    FROM asset_versions
    WHERE NOT is_deleted AND (valid_to IS NULL OR valid_to > valid_from)
), marked AS (
    SELECT *, CASE WHEN max(t) OVER (PARTITION BY asset_id ORDER BY f, t
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= f
                   THEN 0 ELSE 1 END AS starts
    FROM live
), islands AS (
    SELECT *, sum(starts) OVER (PARTITION BY asset_id ORDER BY f, t
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM marked
)
SELECT asset_id, min(f) AS live_from,
       CASE WHEN max(t) = TIMESTAMPTZ '294000-01-01 00:00:00+00' THEN NULL ELSE max(t) END AS live_to
FROM islands
GROUP BY asset_id, island
