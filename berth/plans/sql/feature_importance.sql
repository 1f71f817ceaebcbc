WITH nd AS (SELECT DISTINCT ON (artifact_id, node_id) * FROM tree_nodes),
f AS (SELECT unnest(['PassengerClass', 'Age', 'SiblingsSpouses', 'ParentsChildren', 'Fare', 'Sex', 'Embarked']) AS feature),
g AS (SELECT DISTINCT artifact_id, feature FROM nd, f),
c AS (SELECT artifact_id, split.feature AS feature, SUM(gain * list_sum(class_counts)) AS w
      FROM nd WHERE split IS NOT NULL AND left_child >= 0 GROUP BY ALL),
t AS (SELECT artifact_id, SUM(w) AS total FROM c GROUP BY artifact_id)
SELECT g.artifact_id, g.feature,
       CASE WHEN t.total > 0 THEN COALESCE(c.w, 0) / t.total ELSE 0.0 END AS importance
FROM g LEFT JOIN c ON c.artifact_id = g.artifact_id AND c.feature = g.feature
LEFT JOIN t ON t.artifact_id = g.artifact_id
