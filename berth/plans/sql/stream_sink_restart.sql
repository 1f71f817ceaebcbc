SELECT sender, COUNT(*) AS n FROM boarding_feed GROUP BY sender
