WITH RECURSIVE e AS (SELECT DISTINCT ON (seq) seq, name, action, version, stage, source FROM registry_events),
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
         FROM life0 l LEFT JOIN cur c ON c.name = l.name AND c.version = l.version),
prod AS (SELECT version, source FROM life WHERE name = 'survival-classifier' AND stage = 'Production' AND NOT deleted
         ORDER BY version DESC LIMIT 1),
art AS (SELECT CAST(regexp_extract(value, '^artifact:(\d+)$', 1) AS BIGINT) AS artifact_id
        FROM (SELECT DISTINCT ON (seq) * FROM run_log)
        WHERE run_id = (SELECT source FROM prod) AND kind = 'artifact' ORDER BY seq DESC LIMIT 1),
r AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL),
nd AS (SELECT DISTINCT ON (artifact_id, node_id) * FROM tree_nodes),
arts AS (SELECT artifact_id FROM art),
walk(rid, artifact_id, node_id) AS (
  SELECT r.rid, arts.artifact_id, 0 FROM r, arts
  UNION ALL
  SELECT w.rid, w.artifact_id,
    CASE WHEN (n.split.threshold IS NOT NULL AND
               (CASE n.split.feature WHEN 'PassengerClass' THEN CAST(r.Pclass AS DOUBLE) WHEN 'Age' THEN r.Age
                 WHEN 'SiblingsSpouses' THEN CAST(r.SibSp AS DOUBLE) WHEN 'ParentsChildren' THEN CAST(r.Parch AS DOUBLE)
                 WHEN 'Fare' THEN r.Fare END) <= n.split.threshold)
           OR (n.split.threshold IS NULL AND COALESCE(list_contains(n.split.left_categories,
               CASE n.split.feature WHEN 'Sex' THEN r.Sex WHEN 'Embarked' THEN r.Embarked
                 WHEN 'PassengerClass' THEN CAST(r.Pclass AS VARCHAR) WHEN 'SiblingsSpouses' THEN CAST(r.SibSp AS VARCHAR)
                 WHEN 'ParentsChildren' THEN CAST(r.Parch AS VARCHAR) END), false))
         THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nd n ON n.artifact_id = w.artifact_id AND n.node_id = w.node_id JOIN r ON r.rid = w.rid
  WHERE n.left_child <> -1),
leaf AS (
  SELECT w.rid, w.artifact_id, w.node_id AS leaf, n.class_counts[1] AS count_0, n.class_counts[2] AS count_1,
         n.class_counts[2] / (n.class_counts[1] + n.class_counts[2]) AS probability, n.prediction
  FROM walk w JOIN nd n ON n.artifact_id = w.artifact_id AND n.node_id = w.node_id WHERE n.left_child = -1)
SELECT r.PassengerId, (SELECT version FROM prod) AS version, leaf.artifact_id, leaf.probability, leaf.prediction
FROM leaf JOIN r ON r.rid = leaf.rid
