WITH c AS (SELECT * FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL),
v AS (SELECT 'Sex' AS col, Sex AS value, COUNT(*) AS n FROM c GROUP BY Sex
      UNION ALL SELECT 'Embarked', Embarked, COUNT(*) FROM c GROUP BY Embarked),
d AS (SELECT col, value, CAST(ROW_NUMBER() OVER (PARTITION BY col ORDER BY n DESC, value ASC) - 1 AS DOUBLE) AS idx FROM v)
SELECT c.PassengerId, c.Survived,
       [CAST(c.Pclass AS DOUBLE), c.Age, CAST(c.SibSp AS DOUBLE), CAST(c.Parch AS DOUBLE), c.Fare, s.idx, e.idx] AS features
FROM c JOIN d s ON s.col = 'Sex' AND s.value = c.Sex JOIN d e ON e.col = 'Embarked' AND e.value = c.Embarked
