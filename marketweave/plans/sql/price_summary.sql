WITH latest AS (SELECT * FROM stored_bars ORDER BY date DESC, ticker ASC LIMIT 20)
SELECT CAST(avg(volume) AS DOUBLE) AS avg_volume, max(open) AS max_open, median(close) AS median_close FROM latest
