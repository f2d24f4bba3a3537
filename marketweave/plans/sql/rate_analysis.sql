WITH parsed AS (
  SELECT series_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
         fetched_at
  FROM series_observations
  WHERE series_id IS NOT NULL
),
typed AS (
  SELECT series_id, date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date
                                 ORDER BY fetched_at DESC, value DESC NULLS LAST) AS rn
    FROM parsed WHERE date IS NOT NULL) WHERE rn = 1
),
bounds AS (SELECT series_id, min(date) AS lo, max(date) AS hi FROM typed GROUP BY series_id),
days AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
daily AS (
  SELECT d.series_id, d.date, t.value AS observed,
         last_value(t.value IGNORE NULLS) OVER (PARTITION BY d.series_id ORDER BY d.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM days d LEFT JOIN typed t ON t.series_id = d.series_id AND t.date = d.date
),
analysis AS (
  SELECT series_id, date, value AS ffr_rate,
         value - lag(value, 1) OVER w AS change_1d,
         value - lag(value, 5) OVER w AS change_5d,
         value - lag(value, 20) OVER w AS change_20d,
         (lag(value, 4) OVER w + lag(value, 3) OVER w + lag(value, 2) OVER w + lag(value, 1) OVER w + value) / 5.0 AS ma5,
         (lag(value, 19) OVER w + lag(value, 18) OVER w + lag(value, 17) OVER w + lag(value, 16) OVER w + lag(value, 15) OVER w
         + lag(value, 14) OVER w + lag(value, 13) OVER w + lag(value, 12) OVER w + lag(value, 11) OVER w + lag(value, 10) OVER w
         + lag(value, 9) OVER w + lag(value, 8) OVER w + lag(value, 7) OVER w + lag(value, 6) OVER w + lag(value, 5) OVER w
         + lag(value, 4) OVER w + lag(value, 3) OVER w + lag(value, 2) OVER w + lag(value, 1) OVER w + value) / 20.0 AS ma20
  FROM daily
  WHERE series_id LIKE 'IR.%'
  WINDOW w AS (PARTITION BY series_id ORDER BY date)
),
rated AS (
  SELECT *, CASE WHEN change_5d > 0.01 THEN 'Tightening' WHEN change_5d < -0.01 THEN 'Easing'
                 ELSE 'Neutral' END AS rate_regime
  FROM analysis
)
SELECT series_id, date, ffr_rate, change_1d, change_5d, change_20d, ma5, ma20, rate_regime FROM rated
