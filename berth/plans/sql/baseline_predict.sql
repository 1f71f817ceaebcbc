WITH maj AS (SELECT COALESCE((SELECT CAST(Survived AS DOUBLE) FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL AND CAST(CAST('0x' || substr(md5('10:' || CAST(PassengerId AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) < 80
                 GROUP BY Survived ORDER BY COUNT(*) DESC, Survived ASC LIMIT 1), 0.0) AS m)
SELECT PassengerId, Survived, (SELECT m FROM maj) AS prediction FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL AND CAST(CAST('0x' || substr(md5('10:' || CAST(PassengerId AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) >= 80
