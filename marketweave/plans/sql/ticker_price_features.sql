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
f AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled FROM clean),
-- Trailing means are left-to-right sums of the lagged closes (oldest first);
-- any missing or null row in the frame makes them null.
m AS (
  SELECT *,
         (lag(close, 4) OVER w + lag(close, 3) OVER w + lag(close, 2) OVER w + lag(close, 1) OVER w + close) / 5.0 AS ma5,
         (lag(close, 19) OVER w + lag(close, 18) OVER w + lag(close, 17) OVER w + lag(close, 16) OVER w + lag(close, 15) OVER w
         + lag(close, 14) OVER w + lag(close, 13) OVER w + lag(close, 12) OVER w + lag(close, 11) OVER w + lag(close, 10) OVER w
         + lag(close, 9) OVER w + lag(close, 8) OVER w + lag(close, 7) OVER w + lag(close, 6) OVER w + lag(close, 5) OVER w
         + lag(close, 4) OVER w + lag(close, 3) OVER w + lag(close, 2) OVER w + lag(close, 1) OVER w + close) / 20.0 AS ma20
  FROM f
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, close,
       (filled / nullif(lag(filled, 1) OVER w, 0) - 1) * 100 AS ret_1d,
       (close / nullif(lag(close, 5) OVER w, 0) - 1) * 100 AS mom_5,
       (close / nullif(lag(close, 20) OVER w, 0) - 1) * 100 AS mom_20,
       ma5, ma20,
       -- sample deviation around ma20, squares summed oldest first
       sqrt(((lag(close, 19) OVER w - ma20) * (lag(close, 19) OVER w - ma20) + (lag(close, 18) OVER w - ma20) * (lag(close, 18) OVER w - ma20) + (lag(close, 17) OVER w - ma20) * (lag(close, 17) OVER w - ma20) + (lag(close, 16) OVER w - ma20) * (lag(close, 16) OVER w - ma20) + (lag(close, 15) OVER w - ma20) * (lag(close, 15) OVER w - ma20)
             + (lag(close, 14) OVER w - ma20) * (lag(close, 14) OVER w - ma20) + (lag(close, 13) OVER w - ma20) * (lag(close, 13) OVER w - ma20) + (lag(close, 12) OVER w - ma20) * (lag(close, 12) OVER w - ma20) + (lag(close, 11) OVER w - ma20) * (lag(close, 11) OVER w - ma20) + (lag(close, 10) OVER w - ma20) * (lag(close, 10) OVER w - ma20)
             + (lag(close, 9) OVER w - ma20) * (lag(close, 9) OVER w - ma20) + (lag(close, 8) OVER w - ma20) * (lag(close, 8) OVER w - ma20) + (lag(close, 7) OVER w - ma20) * (lag(close, 7) OVER w - ma20) + (lag(close, 6) OVER w - ma20) * (lag(close, 6) OVER w - ma20) + (lag(close, 5) OVER w - ma20) * (lag(close, 5) OVER w - ma20)
             + (lag(close, 4) OVER w - ma20) * (lag(close, 4) OVER w - ma20) + (lag(close, 3) OVER w - ma20) * (lag(close, 3) OVER w - ma20) + (lag(close, 2) OVER w - ma20) * (lag(close, 2) OVER w - ma20) + (lag(close, 1) OVER w - ma20) * (lag(close, 1) OVER w - ma20) + (close - ma20) * (close - ma20)) / 19.0) AS vol_20
FROM m
WINDOW w AS (PARTITION BY ticker ORDER BY date)
