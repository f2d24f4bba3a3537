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
)
SELECT ticker, source, author, title, description, content, url, url_to_image, published_at FROM clean
