WITH m AS (SELECT AVG(Fare) AS train_mean FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL AND CAST(CAST('0x' || substr(md5('10:' || CAST(PassengerId AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) < 80)
SELECT (SELECT train_mean FROM m) AS train_mean, COUNT(*) AS n_test,
       SQRT(AVG((Fare - (SELECT train_mean FROM m)) * (Fare - (SELECT train_mean FROM m)))) AS rmse
FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL AND CAST(CAST('0x' || substr(md5('10:' || CAST(PassengerId AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) >= 80
