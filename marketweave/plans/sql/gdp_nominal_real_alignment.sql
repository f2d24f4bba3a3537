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
aligned AS (
  SELECT split_part(series_id, '.', 2) AS code, date,
         max(CASE WHEN series_id LIKE 'GDPN.%' THEN value END) AS nominal,
         max(CASE WHEN series_id LIKE 'GDPR.%' THEN value END) AS real
  FROM typed WHERE series_id LIKE 'GDPN.%' OR series_id LIKE 'GDPR.%'
  GROUP BY 1, 2
)
SELECT code, date, nominal, real FROM aligned
