WITH r AS (SELECT * FROM passengers WHERE Survived IS NOT NULL),
u AS (
  SELECT 'Pclass' AS feature, CAST(Pclass AS VARCHAR) AS value, Survived FROM r
  UNION ALL SELECT 'Sex', Sex, Survived FROM r
  UNION ALL SELECT 'Embarked', Embarked, Survived FROM r)
SELECT feature, value, COUNT(*) AS n, COUNT(*) FILTER (WHERE Survived = 1) AS survivors,
       COUNT(*) FILTER (WHERE Survived = 1) / COUNT(*) AS rate
FROM u GROUP BY feature, value
