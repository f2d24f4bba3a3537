SELECT ticker, url, content,
       CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(published_at, 1, 10) AS DATE) END AS date
FROM news_articles
WHERE content IS NOT NULL
  AND regexp_matches(content, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  AND length(content) > 100
