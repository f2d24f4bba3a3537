WITH t AS (SELECT id, job_id, unnest(tags) AS tag FROM feed_entries),
tag_rows AS (
  SELECT tag.term AS term, id AS post_id, min(job_id) AS job_id,
         TIMESTAMP '2025-01-01 00:00:00' AS ingest_timestamp
  FROM t WHERE tag.term IS NOT NULL GROUP BY tag.term, id
)
SELECT term, post_id, job_id, ingest_timestamp FROM tag_rows
