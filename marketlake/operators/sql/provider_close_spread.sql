-- Providers' disagreement on an instrument's daily close.
WITH d AS (
    SELECT asset_id, day, count(*) AS providers, min(close) AS min_close, max(close) AS max_close,
           first(data_source_id ORDER BY close, data_source_id) AS lowest_source,
           first(data_source_id ORDER BY close DESC, data_source_id) AS highest_source
    FROM ({{day_closes}}) x GROUP BY asset_id, day
)
SELECT *, CASE WHEN min_close > 0 THEN round((max_close - min_close) / min_close * 100, 4) END AS spread_pct
FROM d WHERE providers >= 2
