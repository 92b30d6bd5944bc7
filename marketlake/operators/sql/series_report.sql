-- Trend summary with the forecast columns of the same series (null when none).
SELECT t.*, f.points_used, f.last_close, f.predicted_next_close
FROM ({{trend_summary}}) t
LEFT JOIN ({{forecast_next}}) f USING (asset_id, data_source_id)
