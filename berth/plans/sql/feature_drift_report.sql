WITH c AS (SELECT * FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age)
           AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL
           AND CAST('0x' || substr(md5('10:' || CAST(PassengerId AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80),
fd AS (SELECT DISTINCT ON (request_id) * FROM boarding_feed),
tr AS (SELECT 'Pclass' AS feature, CAST(Pclass AS VARCHAR) AS value FROM c UNION ALL SELECT 'Sex', Sex FROM c
       UNION ALL SELECT 'Embarked', Embarked FROM c),
fe AS (SELECT 'Pclass' AS feature, CAST(Pclass AS VARCHAR) AS value FROM fd UNION ALL SELECT 'Sex', Sex FROM fd
       UNION ALL SELECT 'Embarked', Embarked FROM fd),
ts AS (SELECT feature, value, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY feature) AS s FROM tr WHERE value IS NOT NULL GROUP BY feature, value),
fs AS (SELECT feature, value, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY feature) AS s FROM fe WHERE value IS NOT NULL GROUP BY feature, value),
j AS (SELECT COALESCE(ts.feature, fs.feature) AS feature, COALESCE(ts.value, fs.value) AS value,
             COALESCE(ts.s, 0.0) AS train_share, COALESCE(fs.s, 0.0) AS feed_share
      FROM ts FULL JOIN fs ON ts.feature = fs.feature AND ts.value = fs.value)
SELECT feature, value, train_share, feed_share,
       SUM((greatest(feed_share, 0.0001) - greatest(train_share, 0.0001)) * ln(greatest(feed_share, 0.0001) / greatest(train_share, 0.0001)))
         OVER (PARTITION BY feature) AS psi
FROM j
