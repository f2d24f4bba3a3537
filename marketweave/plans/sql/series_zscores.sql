WITH parsed AS (
  SELECT series_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
         fetched_at
  FROM economy_observations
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
steps AS (
  SELECT series_id, date, value FROM (
    SELECT g.series_id, CAST(unnest(generate_series(g.date,
             coalesce(g.next_date - INTERVAL 1 DAY, g.date), INTERVAL 1 DAY)) AS DATE) AS date, g.value
    FROM (SELECT series_id, date, value, lead(date) OVER (PARTITION BY series_id ORDER BY date) AS next_date
          FROM typed WHERE (series_id LIKE 'GDPN.%' OR series_id LIKE 'GDPR.%') AND value IS NOT NULL) g)
),
zjoin AS (
  SELECT split_part(r.series_id, '.', 2) AS code, r.date, r.value AS rate, g.value AS gdp
  FROM daily r JOIN steps g
    ON split_part(r.series_id, '.', 2) = split_part(g.series_id, '.', 2) AND r.date = g.date
  WHERE r.series_id LIKE 'IR.%' AND g.series_id LIKE 'GDPN.%'
),
z AS (
  SELECT code, date,
         CASE WHEN stddev_pop(rate) OVER c <> 0 THEN (rate - avg(rate) OVER c) / stddev_pop(rate) OVER c END AS rate_z,
         CASE WHEN stddev_pop(gdp) OVER c <> 0 THEN (gdp - avg(gdp) OVER c) / stddev_pop(gdp) OVER c END AS gdp_z
  FROM zjoin WINDOW c AS (PARTITION BY code)
),
zscores AS (
  SELECT code, date, rate_z, gdp_z,
         CASE WHEN rate_z > 1 THEN 1 ELSE 0 END AS high_rate_regime,
         CASE WHEN gdp_z < -1 THEN 1 ELSE 0 END AS low_growth_regime
  FROM z
)
SELECT code, date, rate_z, gdp_z, high_rate_regime, low_growth_regime FROM zscores
