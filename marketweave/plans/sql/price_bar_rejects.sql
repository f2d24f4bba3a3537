SELECT ticker, date, pulled_at, reason FROM (
  SELECT ticker, date, pulled_at,
         CASE WHEN ticker IS NULL OR trim(ticker) = '' THEN 'null_ticker'
              WHEN NOT coalesce(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   OR TRY_CAST(substr(date, 1, 10) AS DATE) IS NULL THEN 'bad_date'
              WHEN NOT coalesce(isfinite(open) AND isfinite(high) AND isfinite(low)
                                AND isfinite(close) AND isfinite(adj_close), false) THEN 'bad_price'
         END AS reason
  FROM price_bars) WHERE reason IS NOT NULL
