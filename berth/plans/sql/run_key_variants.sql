WITH l AS (SELECT DISTINCT ON (seq) seq, run_id, kind, key FROM run_log),
c AS (SELECT *, CASE lower(trim(key)) WHEN 'accuracy' THEN 'accuracy' WHEN 'maxdepth' THEN 'maxDepth'
                 WHEN 'maxbins' THEN 'maxBins' WHEN 'model' THEN 'model' END AS canonical FROM l)
SELECT kind, key, canonical, COUNT(*) AS n_rows, COUNT(DISTINCT run_id) AS n_runs
FROM c WHERE canonical IS NOT NULL AND key <> canonical GROUP BY kind, key, canonical
