WITH typed AS (
  SELECT ticker,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date,
         CASE WHEN isfinite(open) THEN round_even(open * 100, 0) / 100 END AS open,
         CASE WHEN isfinite(high) THEN round_even(high * 100, 0) / 100 END AS high,
         CASE WHEN isfinite(low) THEN round_even(low * 100, 0) / 100 END AS low,
         CASE WHEN isfinite(close) THEN round_even(close * 100, 0) / 100 END AS close,
         CASE WHEN isfinite(adj_close) THEN round_even(adj_close * 100, 0) / 100 END AS adj_close,
         CASE WHEN isfinite(volume) THEN CAST(trunc(volume) AS BIGINT) END AS volume,
         pulled_at
  FROM price_bars
),
clean AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
        ORDER BY pulled_at, close NULLS LAST, open NULLS LAST, high NULLS LAST, low NULLS LAST,
                 adj_close NULLS LAST, volume NULLS LAST) AS rn
    FROM typed WHERE date IS NOT NULL AND ticker IS NOT NULL) WHERE rn = 1
),
held AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 10 AS is_test
  FROM clean
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
)
SELECT ticker, date, is_test,
  CASE WHEN stddev_pop(CASE WHEN NOT is_test THEN CAST(open AS DOUBLE) END) OVER t = 0 THEN CAST(open AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(open AS DOUBLE) END) OVER t ELSE (CAST(open AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(open AS DOUBLE) END) OVER t) / stddev_pop(CASE WHEN NOT is_test THEN CAST(open AS DOUBLE) END) OVER t END AS z_open,
  CASE WHEN stddev_pop(CASE WHEN NOT is_test THEN CAST(high AS DOUBLE) END) OVER t = 0 THEN CAST(high AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(high AS DOUBLE) END) OVER t ELSE (CAST(high AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(high AS DOUBLE) END) OVER t) / stddev_pop(CASE WHEN NOT is_test THEN CAST(high AS DOUBLE) END) OVER t END AS z_high,
  CASE WHEN stddev_pop(CASE WHEN NOT is_test THEN CAST(low AS DOUBLE) END) OVER t = 0 THEN CAST(low AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(low AS DOUBLE) END) OVER t ELSE (CAST(low AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(low AS DOUBLE) END) OVER t) / stddev_pop(CASE WHEN NOT is_test THEN CAST(low AS DOUBLE) END) OVER t END AS z_low,
  CASE WHEN stddev_pop(CASE WHEN NOT is_test THEN CAST(close AS DOUBLE) END) OVER t = 0 THEN CAST(close AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(close AS DOUBLE) END) OVER t ELSE (CAST(close AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(close AS DOUBLE) END) OVER t) / stddev_pop(CASE WHEN NOT is_test THEN CAST(close AS DOUBLE) END) OVER t END AS z_close,
  CASE WHEN stddev_pop(CASE WHEN NOT is_test THEN CAST(volume AS DOUBLE) END) OVER t = 0 THEN CAST(volume AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(volume AS DOUBLE) END) OVER t ELSE (CAST(volume AS DOUBLE) - avg(CASE WHEN NOT is_test THEN CAST(volume AS DOUBLE) END) OVER t) / stddev_pop(CASE WHEN NOT is_test THEN CAST(volume AS DOUBLE) END) OVER t END AS z_volume
FROM held WINDOW t AS (PARTITION BY ticker)
