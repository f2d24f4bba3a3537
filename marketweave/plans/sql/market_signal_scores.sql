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
the_code AS (SELECT min(code) AS code FROM panel),
sig AS (
  SELECT * FROM signal_inputs QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY sentiment_score DESC NULLS LAST, technical_signal DESC NULLS LAST) = 1
),
scored AS (
  SELECT s.ticker, s.date,
         0.4 * sign(p.ffr_momentum) + 0.4 * sign(p.gdp_mom) - 0.2 * z.high_rate_regime AS macro,
         s.sentiment_score, s.technical_signal
  FROM sig s
  LEFT JOIN (SELECT * FROM gpanel WHERE code = (SELECT code FROM the_code)) p ON p.date = s.date
  LEFT JOIN (SELECT * FROM zscores WHERE code = (SELECT code FROM the_code)) z ON z.date = s.date
)
SELECT ticker, date, macro, 0.3 * macro + 0.3 * sentiment_score + 0.4 * technical_signal AS score,
       CASE WHEN 0.3 * macro + 0.3 * sentiment_score + 0.4 * technical_signal > 1e-9 THEN 'BUY'
            WHEN 0.3 * macro + 0.3 * sentiment_score + 0.4 * technical_signal < -1e-9 THEN 'SELL'
            ELSE 'HOLD' END AS signal
FROM scored
