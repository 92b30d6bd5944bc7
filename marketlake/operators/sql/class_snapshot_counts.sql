-- Live and deleted assets per instrument class at 2025-07-01.
SELECT instrument_class,
       count(*) FILTER (WHERE NOT is_deleted) AS live_assets,
       count(*) FILTER (WHERE is_deleted) AS deleted_assets
FROM ({{versions_at|at=TIMESTAMPTZ '2025-07-01 00:00:00+00'}}) v
GROUP BY instrument_class
