-- Trend rows of listed assets with their current symbol and class.
SELECT t.*, l.symbol, l.instrument_class
FROM ({{trend_summary}}) t
JOIN ({{assets_list}}) l USING (asset_id)
