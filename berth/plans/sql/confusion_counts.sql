WITH RECURSIVE r AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL AND CAST(CAST('0x' || substr(md5('10:' || CAST(PassengerId AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) >= 80),
nd AS (SELECT DISTINCT ON (artifact_id, node_id) * FROM tree_nodes),
arts AS (SELECT DISTINCT artifact_id FROM tree_nodes),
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
SELECT leaf.artifact_id, r.Survived, leaf.prediction, COUNT(*) AS n
FROM leaf JOIN r ON r.rid = leaf.rid GROUP BY ALL
