-- Per asset history profile.
SELECT asset_id,
       count(*) AS versions,
       count(*) FILTER (WHERE is_deleted) AS tombstones,
       min(valid_from) AS first_valid_from,
       max(version_no) FILTER (WHERE valid_to IS NULL) AS current_version_no,
       arg_max(is_deleted, version_no) FILTER (WHERE valid_to IS NULL) AS currently_deleted,
       count(DISTINCT source_id) AS sources
FROM asset_versions
GROUP BY asset_id
