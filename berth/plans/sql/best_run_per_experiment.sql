WITH l AS (SELECT DISTINCT ON (seq) * FROM run_log),
lastrow AS (SELECT run_id, experiment, run_name FROM (
  SELECT run_id, experiment, run_name, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn FROM l) WHERE rn = 1),
rcur AS (SELECT run_id, kind, key, value FROM (
  SELECT run_id, kind, key, value, ROW_NUMBER() OVER (PARTITION BY run_id, kind, key ORDER BY seq DESC) AS rn FROM l) WHERE rn = 1),
runs AS (
  SELECT lr.experiment, lr.run_id, lr.run_name, d.value AS maxDepth, b.value AS maxBins,
         TRY_CAST(a.value AS DOUBLE) AS accuracy, m.value AS artifact
  FROM lastrow lr
  LEFT JOIN rcur d ON d.run_id = lr.run_id AND d.kind = 'param' AND d.key = 'maxDepth'
  LEFT JOIN rcur b ON b.run_id = lr.run_id AND b.kind = 'param' AND b.key = 'maxBins'
  LEFT JOIN rcur a ON a.run_id = lr.run_id AND a.kind = 'metric' AND a.key = 'accuracy'
  LEFT JOIN rcur m ON m.run_id = lr.run_id AND m.kind = 'artifact' AND m.key = 'model')
SELECT experiment, run_id, run_name, accuracy FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment ORDER BY accuracy DESC, run_id ASC) AS rn
  FROM runs WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) WHERE rn = 1
