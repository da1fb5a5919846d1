WITH days AS (
  SELECT day,
         count(*) AS n_rows,
         list_sort(list(epoch_us(archived_at) - epoch_us(timestamp))) AS lags,
         count(*) FILTER ((archived_at AT TIME ZONE 'UTC')::DATE > day) AS n_after_midnight
  FROM {{dated_events}}
  WHERE timestamp IS NOT NULL
  GROUP BY day
)
SELECT day,
       n_rows,
       lags[ceil(n_rows * 50 / 100)::BIGINT] AS p50_lag_us,
       lags[ceil(n_rows * 99 / 100)::BIGINT] AS p99_lag_us,
       lags[n_rows] AS max_lag_us,
       len([waited FOR waited IN lags IF waited > 3600000000]) AS n_over_hour,
       n_after_midnight
FROM days
