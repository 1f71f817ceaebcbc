WITH l AS (SELECT DISTINCT ON (seq) * FROM run_log WHERE kind = 'metric' AND step IS NOT NULL)
SELECT run_id, key, step, TRY_CAST(arg_max(value, seq) AS DOUBLE) AS value, COUNT(*) AS n_values
FROM l GROUP BY run_id, key, step
