SELECT period, date_trunc(period, day)::DATE AS period_start, category, count(*) AS n_pins
FROM (SELECT *, unnest(['year', 'month', 'day']) AS period FROM {{dated_events}})
WHERE timestamp IS NOT NULL
GROUP BY ALL
