SELECT Survived, COUNT(*) AS n FROM passengers GROUP BY Survived
