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
rate_obs AS (
  SELECT split_part(series_id, '.', 2) AS code, date, value AS ffr_rate,
         (value / nullif(lag(value, 5) OVER (PARTITION BY series_id ORDER BY date), 0) - 1) * 100 AS ffr_momentum
  FROM typed WHERE series_id LIKE 'IR.%' AND value IS NOT NULL
),
gdp_obs AS (
  SELECT split_part(series_id, '.', 2) AS code, date, value AS gdp_level,
         (value / nullif(lag(value, 1) OVER (PARTITION BY series_id ORDER BY date), 0) - 1) * 100 AS gdp_growth
  FROM typed WHERE series_id LIKE 'GDPN.%' AND value IS NOT NULL
),
codes AS (SELECT DISTINCT code FROM rate_obs WHERE code IN (SELECT code FROM gdp_obs)),
pbounds AS (
  SELECT code, min(date) AS lo, max(date) AS hi FROM (
    SELECT code, date FROM rate_obs UNION ALL SELECT code, date FROM gdp_obs) u
  WHERE code IN (SELECT code FROM codes) GROUP BY code
),
pdays AS (SELECT code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM pbounds),
pjoined AS (
  SELECT d.code, d.date, r.ffr_rate, r.ffr_momentum, g.gdp_level, g.gdp_growth
  FROM pdays d LEFT JOIN rate_obs r ON r.code = d.code AND r.date = d.date
               LEFT JOIN gdp_obs g ON g.code = d.code AND g.date = d.date
),
pffill AS (
  SELECT code, date,
    last_value(ffr_rate IGNORE NULLS) OVER f AS ffr_rate,
    last_value(ffr_momentum IGNORE NULLS) OVER f AS ffr_momentum,
    last_value(gdp_level IGNORE NULLS) OVER f AS gdp_level,
    last_value(gdp_growth IGNORE NULLS) OVER f AS gdp_growth
  FROM pjoined WINDOW f AS (PARTITION BY code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
panel AS (
  SELECT code, date,
    coalesce(ffr_rate, first_value(ffr_rate IGNORE NULLS) OVER b) AS ffr_rate,
    coalesce(ffr_momentum, first_value(ffr_momentum IGNORE NULLS) OVER b) AS ffr_momentum,
    coalesce(gdp_level, first_value(gdp_level IGNORE NULLS) OVER b) AS gdp_level,
    coalesce(gdp_growth, first_value(gdp_growth IGNORE NULLS) OVER b) AS gdp_growth
  FROM pffill WINDOW b AS (PARTITION BY code ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
gpanel AS (
  SELECT *, (gdp_level / nullif(lag(gdp_level, 20) OVER (PARTITION BY code ORDER BY date), 0) - 1) * 100 AS gdp_mom
  FROM panel
),
the_code AS (SELECT min(split_part(series_id, '.', 2)) AS code FROM typed WHERE series_id LIKE 'IR.%')
SELECT code, date, ffr_rate, ffr_momentum, gdp_level, gdp_growth FROM panel
