-- Forecast over the live points of 2025-10-01 .. 2025-12-31, inclusive.
SELECT * FROM ({{forecast_next|window=AND ts >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-12-31 00:00:00+00'}}) t
