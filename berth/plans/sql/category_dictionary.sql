WITH c AS (SELECT * FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL),
v AS (SELECT 'Sex' AS "column", Sex AS value, COUNT(*) AS n FROM c GROUP BY Sex
      UNION ALL SELECT 'Embarked', Embarked, COUNT(*) FROM c GROUP BY Embarked)
SELECT "column", value, n,
       CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) - 1 AS DOUBLE) AS "index"
FROM v
