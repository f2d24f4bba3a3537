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
stored AS (SELECT ticker, date, open, high, low, close, adj_close, volume FROM stored_bars),
marks AS (SELECT ticker, max(date) AS high_water, count(*) AS n_rows FROM stored_bars GROUP BY ticker),
since AS (
  SELECT c.* FROM clean c LEFT JOIN marks m ON m.ticker = c.ticker
  WHERE c.date >= coalesce(m.high_water, DATE '2024-01-01')
),
combined AS (
  SELECT * FROM stored
  UNION ALL
  SELECT s.* FROM since s WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.ticker = s.ticker AND t.date = s.date)
)
SELECT DISTINCT * FROM (SELECT * FROM stored UNION ALL SELECT * FROM clean)
