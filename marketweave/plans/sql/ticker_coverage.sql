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
landed AS (SELECT ticker, count(*) AS landed_rows FROM price_bars WHERE ticker IS NOT NULL GROUP BY ticker),
rejected AS (
  SELECT ticker, count(*) AS rejected_rows FROM price_bars
  WHERE ticker IS NOT NULL AND (
        trim(ticker) = ''
     OR NOT coalesce(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
     OR TRY_CAST(substr(date, 1, 10) AS DATE) IS NULL
     OR NOT coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                     AND isfinite(adj_close), false))
  GROUP BY ticker),
cleaned AS (SELECT ticker, count(*) AS clean_rows, min(date) AS first_landed, max(date) AS last_landed
            FROM clean GROUP BY ticker),
kept AS (SELECT ticker, count(*) AS stored_rows, min(date) AS first_stored, max(date) AS last_stored
         FROM stored_bars GROUP BY ticker),
fresh AS (SELECT c.ticker, count(*) AS new_rows FROM clean c
          WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = c.ticker AND s.date = c.date)
          GROUP BY c.ticker),
tickers AS (SELECT ticker FROM landed UNION SELECT ticker FROM rejected UNION SELECT ticker FROM cleaned
            UNION SELECT ticker FROM kept UNION SELECT ticker FROM fresh)
SELECT t.ticker,
       coalesce(l.landed_rows, 0) AS landed_rows, coalesce(r.rejected_rows, 0) AS rejected_rows,
       coalesce(c.clean_rows, 0) AS clean_rows, coalesce(k.stored_rows, 0) AS stored_rows,
       coalesce(f.new_rows, 0) AS new_rows,
       c.first_landed, c.last_landed, k.first_stored, k.last_stored
FROM tickers t
LEFT JOIN landed l ON l.ticker = t.ticker LEFT JOIN rejected r ON r.ticker = t.ticker
LEFT JOIN cleaned c ON c.ticker = t.ticker LEFT JOIN kept k ON k.ticker = t.ticker
LEFT JOIN fresh f ON f.ticker = t.ticker
