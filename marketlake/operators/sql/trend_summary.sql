-- Trend summary per series: period, min/max/mean close, % change and direction.
WITH agg AS (
    SELECT asset_id, data_source_id,
           count(*) AS n, count(close) AS n_close,
           min(ts) AS period_start, max(ts) AS period_end,
           min(close) AS mn, max(close) AS mx, avg(close) AS av,
           max(CASE WHEN pos = 0 THEN close END) AS first_close,
           max(CASE WHEN pos = n - 1 THEN close END) AS last_close
    FROM ({{live_series}}) s
    GROUP BY asset_id, data_source_id
), chg AS (
    SELECT *, CASE WHEN first_close = 0 THEN NULL
                   ELSE (last_close - first_close) / first_close * 100 END AS change
    FROM agg
    WHERE n >= 2 AND n_close >= 1
)
SELECT asset_id, data_source_id, period_start, period_end,
       round(mn, 6) + 0.0 AS min_close,
       round(mx, 6) + 0.0 AS max_close,
       round(av, 6) + 0.0 AS avg_close,
       round(change, 4) + 0.0 AS pct_change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END AS direction
FROM chg
