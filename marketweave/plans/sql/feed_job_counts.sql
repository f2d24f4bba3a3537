WITH per_job AS (SELECT job_id, count(*) AS n_entries, count(DISTINCT id) AS n_posts FROM feed_entries GROUP BY job_id),
firsts AS (SELECT job_id, count(*) AS n_new FROM (SELECT id, min(job_id) AS job_id FROM feed_entries GROUP BY id) GROUP BY job_id)
SELECT p.job_id, p.n_entries, p.n_posts, coalesce(f.n_new, 0) AS n_new
FROM per_job p LEFT JOIN firsts f ON f.job_id = p.job_id
