-- Each asset's valid version at the instant {{at}}, tombstones included.
SELECT * FROM asset_versions v
WHERE valid_from <= {{at}} AND (valid_to IS NULL OR valid_to > {{at}})
  AND version_no = (SELECT max(version_no) FROM asset_versions o
                    WHERE o.asset_id = v.asset_id AND o.valid_from <= {{at}}
                      AND (o.valid_to IS NULL OR o.valid_to > {{at}}))
