WITH l AS (SELECT DISTINCT ON (seq) * FROM run_log),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, kind, key ORDER BY seq DESC) AS rn,
             COUNT(*) OVER (PARTITION BY run_id, kind, key) AS n_logged FROM l)
SELECT run_id, kind, key, value, step, logged_at, seq AS last_seq, n_logged FROM r WHERE rn = 1
