SELECT 'all' AS breakdown, CAST(NULL AS VARCHAR) AS value, Survived, COUNT(*) AS n FROM passengers GROUP BY Survived
UNION ALL
SELECT 'sex', Sex, Survived, COUNT(*) FROM passengers GROUP BY Sex, Survived
UNION ALL
SELECT 'class', CAST(Pclass AS VARCHAR), Survived, COUNT(*) FROM passengers GROUP BY Pclass, Survived
