-- Day-over-day return of each series' daily close, against the nearest earlier day with a bar.
WITH b AS (
    SELECT asset_id, data_source_id, day, close,
           lag(day) OVER w AS prev_day, lag(close) OVER w AS prev_close
    FROM ({{series_daily_bars}}) x
    WINDOW w AS (PARTITION BY asset_id, data_source_id ORDER BY day)
)
SELECT asset_id, data_source_id, day, close, prev_day, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return
FROM b WHERE prev_day IS NOT NULL
