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
)
SELECT series_id, date, observed, value FROM daily
