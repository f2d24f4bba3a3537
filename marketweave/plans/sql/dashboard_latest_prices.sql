SELECT date, ticker, open, close, volume FROM stored_bars ORDER BY date DESC, ticker ASC LIMIT 20
