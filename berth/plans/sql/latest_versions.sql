WITH e AS (SELECT DISTINCT ON (seq) seq, name, action, version, stage, source FROM registry_events),
reg AS (SELECT name, CAST(ROW_NUMBER() OVER (PARTITION BY name ORDER BY seq) AS INTEGER) AS version, source,
               seq AS registered_seq FROM e WHERE action = 'register'),
delv AS (SELECT r.name, r.version, MIN(d.seq) AS dseq FROM reg r JOIN e d
         ON d.action = 'delete_version' AND d.name = r.name AND d.version = r.version AND d.seq > r.registered_seq GROUP BY ALL),
delm AS (SELECT r.name, r.version, MIN(d.seq) AS mseq FROM reg r JOIN e d
         ON d.action = 'delete_model' AND d.name = r.name AND d.seq > r.registered_seq GROUP BY ALL),
life0 AS (SELECT r.*, least(dv.dseq, dm.mseq) AS deleted_seq FROM reg r
          LEFT JOIN delv dv ON dv.name = r.name AND dv.version = r.version
          LEFT JOIN delm dm ON dm.name = r.name AND dm.version = r.version),
tr AS (SELECT name, version, seq, CASE lower(stage) WHEN 'none' THEN 'None' WHEN 'staging' THEN 'Staging'
              WHEN 'production' THEN 'Production' WHEN 'archived' THEN 'Archived' END AS st
       FROM e WHERE action = 'transition'),
valid AS (SELECT tr.* FROM tr JOIN life0 l ON l.name = tr.name AND l.version = tr.version
          WHERE tr.st IS NOT NULL AND tr.seq > l.registered_seq AND (l.deleted_seq IS NULL OR tr.seq < l.deleted_seq)),
cur AS (SELECT name, version, st, seq FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY name, version ORDER BY seq DESC) AS rn FROM valid) WHERE rn = 1),
life AS (SELECT l.name, l.version, COALESCE(c.st, 'None') AS stage, c.seq AS stage_seq,
                l.deleted_seq IS NOT NULL AS deleted, l.deleted_seq, l.source, l.registered_seq
         FROM life0 l LEFT JOIN cur c ON c.name = l.name AND c.version = l.version)
SELECT name, stage, MAX(version) AS version FROM life WHERE NOT deleted GROUP BY name, stage
