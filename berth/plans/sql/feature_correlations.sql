WITH clean AS MATERIALIZED (
WITH c AS (SELECT * FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL),
v AS (SELECT 'Sex' AS col, Sex AS value, COUNT(*) AS n FROM c GROUP BY Sex
      UNION ALL SELECT 'Embarked', Embarked, COUNT(*) FROM c GROUP BY Embarked),
d AS (SELECT col, value, CAST(ROW_NUMBER() OVER (PARTITION BY col ORDER BY n DESC, value ASC) - 1 AS DOUBLE) AS idx FROM v)
SELECT c.PassengerId, c.Survived, c.Pclass AS PassengerClass, c.Age, c.SibSp AS SiblingsSpouses,
       c.Parch AS ParentsChildren, c.Fare, s.idx AS Sex_index, e.idx AS Embarked_index
FROM c JOIN d s ON s.col = 'Sex' AND s.value = c.Sex JOIN d e ON e.col = 'Embarked' AND e.value = c.Embarked
)
SELECT 'Survived' AS column_a, 'PassengerClass' AS column_b, CASE WHEN min(Survived) < max(Survived) AND min(PassengerClass) < max(PassengerClass) THEN corr(Survived, PassengerClass) END AS correlation FROM clean
UNION ALL SELECT 'Survived' AS column_a, 'Age' AS column_b, CASE WHEN min(Survived) < max(Survived) AND min(Age) < max(Age) THEN corr(Survived, Age) END AS correlation FROM clean
UNION ALL SELECT 'Survived' AS column_a, 'SiblingsSpouses' AS column_b, CASE WHEN min(Survived) < max(Survived) AND min(SiblingsSpouses) < max(SiblingsSpouses) THEN corr(Survived, SiblingsSpouses) END AS correlation FROM clean
UNION ALL SELECT 'Survived' AS column_a, 'ParentsChildren' AS column_b, CASE WHEN min(Survived) < max(Survived) AND min(ParentsChildren) < max(ParentsChildren) THEN corr(Survived, ParentsChildren) END AS correlation FROM clean
UNION ALL SELECT 'Survived' AS column_a, 'Fare' AS column_b, CASE WHEN min(Survived) < max(Survived) AND min(Fare) < max(Fare) THEN corr(Survived, Fare) END AS correlation FROM clean
UNION ALL SELECT 'Survived' AS column_a, 'Sex_index' AS column_b, CASE WHEN min(Survived) < max(Survived) AND min(Sex_index) < max(Sex_index) THEN corr(Survived, Sex_index) END AS correlation FROM clean
UNION ALL SELECT 'Survived' AS column_a, 'Embarked_index' AS column_b, CASE WHEN min(Survived) < max(Survived) AND min(Embarked_index) < max(Embarked_index) THEN corr(Survived, Embarked_index) END AS correlation FROM clean
UNION ALL SELECT 'PassengerClass' AS column_a, 'Age' AS column_b, CASE WHEN min(PassengerClass) < max(PassengerClass) AND min(Age) < max(Age) THEN corr(PassengerClass, Age) END AS correlation FROM clean
UNION ALL SELECT 'PassengerClass' AS column_a, 'SiblingsSpouses' AS column_b, CASE WHEN min(PassengerClass) < max(PassengerClass) AND min(SiblingsSpouses) < max(SiblingsSpouses) THEN corr(PassengerClass, SiblingsSpouses) END AS correlation FROM clean
UNION ALL SELECT 'PassengerClass' AS column_a, 'ParentsChildren' AS column_b, CASE WHEN min(PassengerClass) < max(PassengerClass) AND min(ParentsChildren) < max(ParentsChildren) THEN corr(PassengerClass, ParentsChildren) END AS correlation FROM clean
UNION ALL SELECT 'PassengerClass' AS column_a, 'Fare' AS column_b, CASE WHEN min(PassengerClass) < max(PassengerClass) AND min(Fare) < max(Fare) THEN corr(PassengerClass, Fare) END AS correlation FROM clean
UNION ALL SELECT 'PassengerClass' AS column_a, 'Sex_index' AS column_b, CASE WHEN min(PassengerClass) < max(PassengerClass) AND min(Sex_index) < max(Sex_index) THEN corr(PassengerClass, Sex_index) END AS correlation FROM clean
UNION ALL SELECT 'PassengerClass' AS column_a, 'Embarked_index' AS column_b, CASE WHEN min(PassengerClass) < max(PassengerClass) AND min(Embarked_index) < max(Embarked_index) THEN corr(PassengerClass, Embarked_index) END AS correlation FROM clean
UNION ALL SELECT 'Age' AS column_a, 'SiblingsSpouses' AS column_b, CASE WHEN min(Age) < max(Age) AND min(SiblingsSpouses) < max(SiblingsSpouses) THEN corr(Age, SiblingsSpouses) END AS correlation FROM clean
UNION ALL SELECT 'Age' AS column_a, 'ParentsChildren' AS column_b, CASE WHEN min(Age) < max(Age) AND min(ParentsChildren) < max(ParentsChildren) THEN corr(Age, ParentsChildren) END AS correlation FROM clean
UNION ALL SELECT 'Age' AS column_a, 'Fare' AS column_b, CASE WHEN min(Age) < max(Age) AND min(Fare) < max(Fare) THEN corr(Age, Fare) END AS correlation FROM clean
UNION ALL SELECT 'Age' AS column_a, 'Sex_index' AS column_b, CASE WHEN min(Age) < max(Age) AND min(Sex_index) < max(Sex_index) THEN corr(Age, Sex_index) END AS correlation FROM clean
UNION ALL SELECT 'Age' AS column_a, 'Embarked_index' AS column_b, CASE WHEN min(Age) < max(Age) AND min(Embarked_index) < max(Embarked_index) THEN corr(Age, Embarked_index) END AS correlation FROM clean
UNION ALL SELECT 'SiblingsSpouses' AS column_a, 'ParentsChildren' AS column_b, CASE WHEN min(SiblingsSpouses) < max(SiblingsSpouses) AND min(ParentsChildren) < max(ParentsChildren) THEN corr(SiblingsSpouses, ParentsChildren) END AS correlation FROM clean
UNION ALL SELECT 'SiblingsSpouses' AS column_a, 'Fare' AS column_b, CASE WHEN min(SiblingsSpouses) < max(SiblingsSpouses) AND min(Fare) < max(Fare) THEN corr(SiblingsSpouses, Fare) END AS correlation FROM clean
UNION ALL SELECT 'SiblingsSpouses' AS column_a, 'Sex_index' AS column_b, CASE WHEN min(SiblingsSpouses) < max(SiblingsSpouses) AND min(Sex_index) < max(Sex_index) THEN corr(SiblingsSpouses, Sex_index) END AS correlation FROM clean
UNION ALL SELECT 'SiblingsSpouses' AS column_a, 'Embarked_index' AS column_b, CASE WHEN min(SiblingsSpouses) < max(SiblingsSpouses) AND min(Embarked_index) < max(Embarked_index) THEN corr(SiblingsSpouses, Embarked_index) END AS correlation FROM clean
UNION ALL SELECT 'ParentsChildren' AS column_a, 'Fare' AS column_b, CASE WHEN min(ParentsChildren) < max(ParentsChildren) AND min(Fare) < max(Fare) THEN corr(ParentsChildren, Fare) END AS correlation FROM clean
UNION ALL SELECT 'ParentsChildren' AS column_a, 'Sex_index' AS column_b, CASE WHEN min(ParentsChildren) < max(ParentsChildren) AND min(Sex_index) < max(Sex_index) THEN corr(ParentsChildren, Sex_index) END AS correlation FROM clean
UNION ALL SELECT 'ParentsChildren' AS column_a, 'Embarked_index' AS column_b, CASE WHEN min(ParentsChildren) < max(ParentsChildren) AND min(Embarked_index) < max(Embarked_index) THEN corr(ParentsChildren, Embarked_index) END AS correlation FROM clean
UNION ALL SELECT 'Fare' AS column_a, 'Sex_index' AS column_b, CASE WHEN min(Fare) < max(Fare) AND min(Sex_index) < max(Sex_index) THEN corr(Fare, Sex_index) END AS correlation FROM clean
UNION ALL SELECT 'Fare' AS column_a, 'Embarked_index' AS column_b, CASE WHEN min(Fare) < max(Fare) AND min(Embarked_index) < max(Embarked_index) THEN corr(Fare, Embarked_index) END AS correlation FROM clean
UNION ALL SELECT 'Sex_index' AS column_a, 'Embarked_index' AS column_b, CASE WHEN min(Sex_index) < max(Sex_index) AND min(Embarked_index) < max(Embarked_index) THEN corr(Sex_index, Embarked_index) END AS correlation FROM clean
