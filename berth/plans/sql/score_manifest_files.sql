WITH RECURSIVE d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM manifest_lines),
t AS (SELECT file_name, line_no, line,
             regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS txt FROM d WHERE line_no > 1),
f AS (SELECT file_name, line_no, line,
             list_transform(regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                         WHEN x = '' THEN NULL ELSE x END) AS fl
      FROM t WHERE txt <> ''),
p AS (SELECT file_name, line_no, line, fl,
        TRY_CAST(fl[1] AS BIGINT) AS PassengerId, TRY_CAST(fl[2] AS INTEGER) AS Survived,
        TRY_CAST(fl[3] AS INTEGER) AS Pclass, fl[4] AS Name, fl[5] AS Sex, TRY_CAST(fl[6] AS DOUBLE) AS Age,
        TRY_CAST(fl[7] AS INTEGER) AS SibSp, TRY_CAST(fl[8] AS INTEGER) AS Parch, fl[9] AS Ticket,
        TRY_CAST(fl[10] AS DOUBLE) AS Fare, fl[11] AS Cabin, fl[12] AS Embarked
      FROM f),
g AS (SELECT *, (len(fl) = 12 AND fl[1] IS NOT NULL
        AND (fl[1] IS NULL OR PassengerId IS NOT NULL) AND (fl[2] IS NULL OR Survived IS NOT NULL)
        AND (fl[3] IS NULL OR Pclass IS NOT NULL) AND (fl[6] IS NULL OR Age IS NOT NULL)
        AND (fl[7] IS NULL OR SibSp IS NOT NULL) AND (fl[8] IS NULL OR Parch IS NOT NULL)
        AND (fl[10] IS NULL OR Fare IS NOT NULL)) AS good FROM p),
r AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM g WHERE good AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL),
nd AS (SELECT DISTINCT ON (artifact_id, node_id) * FROM tree_nodes),
arts AS (SELECT (SELECT artifact_id FROM tree_nodes GROUP BY artifact_id ORDER BY (MAX(left_child) < 0), artifact_id LIMIT 1) AS artifact_id),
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
SELECT r.file_name, r.line_no, r.PassengerId, leaf.probability, leaf.prediction FROM leaf JOIN r ON r.rid = leaf.rid
