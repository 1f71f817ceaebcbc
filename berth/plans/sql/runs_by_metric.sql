WITH cur AS (SELECT run_id, kind, key, max_by(value, seq) AS value FROM run_log GROUP BY ALL),
last AS (SELECT run_id, max_by(struct_pack(e := experiment, n := run_name), seq) AS l FROM run_log GROUP BY run_id),
params AS (SELECT run_id, list(struct_pack(key := key, value := value) ORDER BY key) AS params
           FROM cur WHERE kind = 'param' GROUP BY run_id),
m AS (SELECT l.l.e AS experiment, c.key AS metric, c.run_id, l.l.n AS run_name, TRY_CAST(c.value AS DOUBLE) AS value,
             COALESCE(p.params, []) AS params
      FROM cur c JOIN last l USING (run_id) LEFT JOIN params p USING (run_id) WHERE c.kind = 'metric')
SELECT *, CAST(RANK() OVER (PARTITION BY experiment, metric
                            ORDER BY CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS INTEGER) AS rank
FROM m
