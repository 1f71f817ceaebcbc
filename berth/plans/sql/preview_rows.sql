SELECT * FROM passengers ORDER BY PassengerId LIMIT 10
