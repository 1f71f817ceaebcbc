SELECT Pclass, Survived, COUNT(*) AS n FROM passengers GROUP BY Pclass, Survived ORDER BY Pclass ASC NULLS FIRST
