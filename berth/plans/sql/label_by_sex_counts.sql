SELECT Survived, Sex, COUNT(*) AS n FROM passengers GROUP BY Survived, Sex
