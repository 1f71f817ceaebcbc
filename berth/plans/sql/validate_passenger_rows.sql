SELECT PassengerId, rule FROM (
  SELECT PassengerId,
    CASE WHEN Survived IS NOT NULL AND Survived NOT IN (0, 1) THEN 'label'
         WHEN Pclass IS NULL OR Pclass NOT IN (1, 2, 3) THEN 'class'
         WHEN Embarked IS NOT NULL AND Embarked NOT IN ('S', 'C', 'Q') THEN 'port'
         WHEN Sex IS NOT NULL AND Sex NOT IN ('male', 'female') THEN 'sex'
         WHEN Age < 0 OR Fare < 0 THEN 'negative' END AS rule
  FROM passengers) t
WHERE rule IS NOT NULL
