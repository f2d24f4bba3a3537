WITH t AS (SELECT id, job_id, unnest(tags) AS tag FROM feed_entries),
tag_rows AS (
  SELECT term, post_id, job_id, strptime(substr(job_id, 1, 12), '%Y%m%d%H%M') AS ingest_timestamp
  FROM (SELECT tag.term AS term, id AS post_id, min(job_id) AS job_id
        FROM t WHERE tag.term IS NOT NULL GROUP BY tag.term, id)
)
SELECT term, post_id, job_id, ingest_timestamp FROM tag_rows
