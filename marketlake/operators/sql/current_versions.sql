-- Each asset's open version with the highest version_no.
SELECT * FROM asset_versions v
WHERE valid_to IS NULL
  AND version_no = (SELECT max(version_no) FROM asset_versions o
                    WHERE o.asset_id = v.asset_id AND o.valid_to IS NULL)
