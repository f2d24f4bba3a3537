SELECT ticker, max(date) AS high_water, count(*) AS n_rows FROM stored_bars GROUP BY ticker
