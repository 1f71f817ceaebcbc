SELECT 'PassengerId' AS "column", COUNT(PassengerId) AS count, CASE WHEN COUNT(CAST(PassengerId AS DOUBLE)) FILTER (WHERE isnan(CAST(PassengerId AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(CAST(PassengerId AS DOUBLE)) END AS mean, CASE WHEN COUNT(CAST(PassengerId AS DOUBLE)) FILTER (WHERE isnan(CAST(PassengerId AS DOUBLE))) > 0 AND COUNT(CAST(PassengerId AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(CAST(PassengerId AS DOUBLE)) END AS stddev,
       CAST(MIN(PassengerId) AS VARCHAR) AS min, CAST(MAX(PassengerId) AS VARCHAR) AS max FROM passengers
UNION ALL
SELECT 'Survived' AS "column", COUNT(Survived) AS count, CASE WHEN COUNT(CAST(Survived AS DOUBLE)) FILTER (WHERE isnan(CAST(Survived AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(CAST(Survived AS DOUBLE)) END AS mean, CASE WHEN COUNT(CAST(Survived AS DOUBLE)) FILTER (WHERE isnan(CAST(Survived AS DOUBLE))) > 0 AND COUNT(CAST(Survived AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(CAST(Survived AS DOUBLE)) END AS stddev,
       CAST(MIN(Survived) AS VARCHAR) AS min, CAST(MAX(Survived) AS VARCHAR) AS max FROM passengers
UNION ALL
SELECT 'Pclass' AS "column", COUNT(Pclass) AS count, CASE WHEN COUNT(CAST(Pclass AS DOUBLE)) FILTER (WHERE isnan(CAST(Pclass AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(CAST(Pclass AS DOUBLE)) END AS mean, CASE WHEN COUNT(CAST(Pclass AS DOUBLE)) FILTER (WHERE isnan(CAST(Pclass AS DOUBLE))) > 0 AND COUNT(CAST(Pclass AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(CAST(Pclass AS DOUBLE)) END AS stddev,
       CAST(MIN(Pclass) AS VARCHAR) AS min, CAST(MAX(Pclass) AS VARCHAR) AS max FROM passengers
UNION ALL
SELECT 'Name' AS "column", COUNT(Name) AS count, CASE WHEN COUNT(TRY_CAST(Name AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Name AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(TRY_CAST(Name AS DOUBLE)) END AS mean, CASE WHEN COUNT(TRY_CAST(Name AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Name AS DOUBLE))) > 0 AND COUNT(TRY_CAST(Name AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(TRY_CAST(Name AS DOUBLE)) END AS stddev,
       MIN(Name) AS min, MAX(Name) AS max FROM passengers
UNION ALL
SELECT 'Sex' AS "column", COUNT(Sex) AS count, CASE WHEN COUNT(TRY_CAST(Sex AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Sex AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(TRY_CAST(Sex AS DOUBLE)) END AS mean, CASE WHEN COUNT(TRY_CAST(Sex AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Sex AS DOUBLE))) > 0 AND COUNT(TRY_CAST(Sex AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(TRY_CAST(Sex AS DOUBLE)) END AS stddev,
       MIN(Sex) AS min, MAX(Sex) AS max FROM passengers
UNION ALL
SELECT 'Age' AS "column", COUNT(Age) AS count, CASE WHEN COUNT(Age) FILTER (WHERE isnan(Age)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(Age) END AS mean, CASE WHEN COUNT(Age) FILTER (WHERE isnan(Age)) > 0 AND COUNT(Age) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(Age) END AS stddev,
       CASE WHEN COUNT(Age) FILTER (WHERE NOT isnan(Age)) = 0 AND COUNT(Age) > 0 THEN 'NaN' ELSE CAST(MIN(Age) FILTER (WHERE NOT isnan(Age)) AS VARCHAR) END AS min, CASE WHEN COUNT(Age) FILTER (WHERE isnan(Age)) > 0 THEN 'NaN' ELSE CAST(MAX(Age) AS VARCHAR) END AS max FROM passengers
UNION ALL
SELECT 'SibSp' AS "column", COUNT(SibSp) AS count, CASE WHEN COUNT(CAST(SibSp AS DOUBLE)) FILTER (WHERE isnan(CAST(SibSp AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(CAST(SibSp AS DOUBLE)) END AS mean, CASE WHEN COUNT(CAST(SibSp AS DOUBLE)) FILTER (WHERE isnan(CAST(SibSp AS DOUBLE))) > 0 AND COUNT(CAST(SibSp AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(CAST(SibSp AS DOUBLE)) END AS stddev,
       CAST(MIN(SibSp) AS VARCHAR) AS min, CAST(MAX(SibSp) AS VARCHAR) AS max FROM passengers
UNION ALL
SELECT 'Parch' AS "column", COUNT(Parch) AS count, CASE WHEN COUNT(CAST(Parch AS DOUBLE)) FILTER (WHERE isnan(CAST(Parch AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(CAST(Parch AS DOUBLE)) END AS mean, CASE WHEN COUNT(CAST(Parch AS DOUBLE)) FILTER (WHERE isnan(CAST(Parch AS DOUBLE))) > 0 AND COUNT(CAST(Parch AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(CAST(Parch AS DOUBLE)) END AS stddev,
       CAST(MIN(Parch) AS VARCHAR) AS min, CAST(MAX(Parch) AS VARCHAR) AS max FROM passengers
UNION ALL
SELECT 'Ticket' AS "column", COUNT(Ticket) AS count, CASE WHEN COUNT(TRY_CAST(Ticket AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Ticket AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(TRY_CAST(Ticket AS DOUBLE)) END AS mean, CASE WHEN COUNT(TRY_CAST(Ticket AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Ticket AS DOUBLE))) > 0 AND COUNT(TRY_CAST(Ticket AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(TRY_CAST(Ticket AS DOUBLE)) END AS stddev,
       MIN(Ticket) AS min, MAX(Ticket) AS max FROM passengers
UNION ALL
SELECT 'Fare' AS "column", COUNT(Fare) AS count, CASE WHEN COUNT(Fare) FILTER (WHERE isnan(Fare)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(Fare) END AS mean, CASE WHEN COUNT(Fare) FILTER (WHERE isnan(Fare)) > 0 AND COUNT(Fare) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(Fare) END AS stddev,
       CASE WHEN COUNT(Fare) FILTER (WHERE NOT isnan(Fare)) = 0 AND COUNT(Fare) > 0 THEN 'NaN' ELSE CAST(MIN(Fare) FILTER (WHERE NOT isnan(Fare)) AS VARCHAR) END AS min, CASE WHEN COUNT(Fare) FILTER (WHERE isnan(Fare)) > 0 THEN 'NaN' ELSE CAST(MAX(Fare) AS VARCHAR) END AS max FROM passengers
UNION ALL
SELECT 'Cabin' AS "column", COUNT(Cabin) AS count, CASE WHEN COUNT(TRY_CAST(Cabin AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Cabin AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(TRY_CAST(Cabin AS DOUBLE)) END AS mean, CASE WHEN COUNT(TRY_CAST(Cabin AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Cabin AS DOUBLE))) > 0 AND COUNT(TRY_CAST(Cabin AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(TRY_CAST(Cabin AS DOUBLE)) END AS stddev,
       MIN(Cabin) AS min, MAX(Cabin) AS max FROM passengers
UNION ALL
SELECT 'Embarked' AS "column", COUNT(Embarked) AS count, CASE WHEN COUNT(TRY_CAST(Embarked AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Embarked AS DOUBLE))) > 0 THEN CAST('NaN' AS DOUBLE) ELSE AVG(TRY_CAST(Embarked AS DOUBLE)) END AS mean, CASE WHEN COUNT(TRY_CAST(Embarked AS DOUBLE)) FILTER (WHERE isnan(TRY_CAST(Embarked AS DOUBLE))) > 0 AND COUNT(TRY_CAST(Embarked AS DOUBLE)) > 1 THEN CAST('NaN' AS DOUBLE) ELSE STDDEV_SAMP(TRY_CAST(Embarked AS DOUBLE)) END AS stddev,
       MIN(Embarked) AS min, MAX(Embarked) AS max FROM passengers
