WITH src AS (
  SELECT *, CASE WHEN starts_with(trim(source), '{')
                 THEN CASE WHEN json_valid(source) THEN json_extract_string(source, '$.name') END
                 ELSE source END AS src_name
  FROM news_articles
),
clean AS (
  SELECT ticker,
         CASE WHEN src_name IS NULL OR trim(src_name) = '' THEN 'Unknown' ELSE src_name END AS source,
         coalesce(author, 'Unknown') AS author,
         coalesce(title, 'No Title') AS title,
         coalesce(description, '') AS description,
         coalesce(content, '') AS content,
         url,
         coalesce(url_to_image, '') AS url_to_image,
         CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_STRPTIME(substr(published_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS published_at,
         fetched_at
  FROM src
),
names AS (SELECT ticker, coalesce(nullif(trim(company_name), ''), ticker) AS company_name FROM companies),
recent AS (
  SELECT c.*, coalesce(n.company_name, c.ticker) AS company_name,
         lower(concat_ws(chr(10), c.title, c.description, c.content)) AS txt
  FROM clean c LEFT JOIN names n ON n.ticker = c.ticker
  WHERE c.published_at >= TIMESTAMP '2024-12-25 00:00:00' AND c.published_at < TIMESTAMP '2025-01-02 00:00:00'
),
hits AS (
  SELECT * FROM recent
  WHERE regexp_matches(txt, '(^|[^\p{L}\p{N}_])(stock|shares|trading|earnings|market)($|[^\p{L}\p{N}_])')
    AND (regexp_matches(txt, '(^|[^\p{L}\p{N}_])\Q' || lower(ticker) || '\E($|[^\p{L}\p{N}_])')
         OR regexp_matches(txt, '(^|[^\p{L}\p{N}_])\Q' || lower(company_name) || '\E($|[^\p{L}\p{N}_])'))
),
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, url ORDER BY fetched_at, title, content) AS rn FROM hits) WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, url) AS rnk FROM once)
SELECT ticker, company_name, url, title, published_at, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= 6
