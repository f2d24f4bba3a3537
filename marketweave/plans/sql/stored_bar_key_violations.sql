SELECT ticker, date, n_rows, problem FROM (
  SELECT ticker, date, count(*) AS n_rows,
         CASE WHEN ticker IS NULL OR date IS NULL THEN 'null_key'
              WHEN count(*) > 1 THEN 'duplicate' END AS problem
  FROM stored_bars GROUP BY ticker, date) WHERE problem IS NOT NULL
