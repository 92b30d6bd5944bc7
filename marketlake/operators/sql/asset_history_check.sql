-- Versions that break a history invariant.
WITH o AS (
    SELECT *,
           lead(version_no) OVER w AS next_no, lead(valid_from) OVER w AS next_from,
           lag(version_no) OVER w AS prev_no, lag(is_deleted) OVER w AS prev_deleted,
           count(*) FILTER (WHERE valid_to IS NULL) OVER (PARTITION BY asset_id) AS n_open
    FROM asset_versions
    WINDOW w AS (PARTITION BY asset_id ORDER BY version_no)
)
SELECT asset_id, version_no, 'inverted' AS failed_check FROM o WHERE valid_to < valid_from
UNION ALL SELECT asset_id, version_no, 'several_open' FROM o WHERE valid_to IS NULL AND n_open > 1
UNION ALL SELECT asset_id, version_no, 'not_contiguous' FROM o
    WHERE next_no IS NOT NULL AND (valid_to IS NULL OR valid_to <> next_from)
UNION ALL SELECT asset_id, version_no, 'double_tombstone' FROM o WHERE is_deleted AND prev_deleted
UNION ALL SELECT asset_id, version_no, 'numbering' FROM o
    WHERE (prev_no IS NULL AND version_no <> 1) OR (prev_no IS NOT NULL AND version_no <> prev_no + 1)
