-- Least-squares line of close on position per series with >= 5 live points, all with a close.
WITH agg AS (
    SELECT asset_id, data_source_id,
           count(*) AS n, count(close) AS n_close,
           regr_slope(close, pos) AS b, regr_intercept(close, pos) AS a,
           arg_max(close, pos) AS last_close
    FROM ({{live_series}}) s
    GROUP BY asset_id, data_source_id
)
SELECT asset_id, data_source_id,
       'linear_regression_on_recent_closes' AS method,
       n AS points_used,
       round(last_close, 6) + 0.0 AS last_close,
       round(a + b * n, 6) + 0.0 AS predicted_next_close
FROM agg
WHERE n >= 5 AND n_close = n
