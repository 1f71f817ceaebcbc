WITH r AS (SELECT * FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Sex IS NOT NULL AND Embarked IS NOT NULL),
med AS (SELECT
  (SELECT Age FROM (SELECT Age, ROW_NUMBER() OVER (ORDER BY Age) AS rk, COUNT(*) OVER () AS n FROM r WHERE Age IS NOT NULL AND NOT isnan(Age)) WHERE rk = CAST(CEIL(n / 2.0) AS BIGINT)) AS age_m,
  (SELECT Fare FROM (SELECT Fare, ROW_NUMBER() OVER (ORDER BY Fare) AS rk, COUNT(*) OVER () AS n FROM r WHERE Fare IS NOT NULL AND NOT isnan(Fare)) WHERE rk = CAST(CEIL(n / 2.0) AS BIGINT)) AS fare_m),
f AS (SELECT PassengerId,
        CASE WHEN Age IS NULL OR isnan(Age) THEN (SELECT age_m FROM med) ELSE Age END AS Age,
        CASE WHEN Fare IS NULL OR isnan(Fare) THEN (SELECT fare_m FROM med) ELSE Fare END AS Fare,
        (Age IS NULL OR isnan(Age) OR Fare IS NULL OR isnan(Fare)) AS imputed
      FROM r),
hi AS (SELECT Fare AS bound FROM (SELECT Fare, ROW_NUMBER() OVER (ORDER BY Fare) AS rk, COUNT(*) OVER () AS n FROM f)
       WHERE rk = CAST(CEIL(0.99 * n) AS BIGINT))
SELECT PassengerId, Age, Fare, imputed FROM f WHERE Fare <= (SELECT bound FROM hi)
