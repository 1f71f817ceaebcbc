SELECT 1 AS position, 'PassengerId' AS "column", 'bigint' AS type, COUNT(*) FILTER (WHERE PassengerId IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 2 AS position, 'Survived' AS "column", 'int' AS type, COUNT(*) FILTER (WHERE Survived IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 3 AS position, 'Pclass' AS "column", 'int' AS type, COUNT(*) FILTER (WHERE Pclass IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 4 AS position, 'Name' AS "column", 'string' AS type, COUNT(*) FILTER (WHERE Name IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 5 AS position, 'Sex' AS "column", 'string' AS type, COUNT(*) FILTER (WHERE Sex IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 6 AS position, 'Age' AS "column", 'double' AS type, COUNT(*) FILTER (WHERE Age IS NULL OR isnan(Age)) AS n_missing FROM passengers
UNION ALL
SELECT 7 AS position, 'SibSp' AS "column", 'int' AS type, COUNT(*) FILTER (WHERE SibSp IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 8 AS position, 'Parch' AS "column", 'int' AS type, COUNT(*) FILTER (WHERE Parch IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 9 AS position, 'Ticket' AS "column", 'string' AS type, COUNT(*) FILTER (WHERE Ticket IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 10 AS position, 'Fare' AS "column", 'double' AS type, COUNT(*) FILTER (WHERE Fare IS NULL OR isnan(Fare)) AS n_missing FROM passengers
UNION ALL
SELECT 11 AS position, 'Cabin' AS "column", 'string' AS type, COUNT(*) FILTER (WHERE Cabin IS NULL) AS n_missing FROM passengers
UNION ALL
SELECT 12 AS position, 'Embarked' AS "column", 'string' AS type, COUNT(*) FILTER (WHERE Embarked IS NULL) AS n_missing FROM passengers
