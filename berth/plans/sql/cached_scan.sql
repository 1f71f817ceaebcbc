SELECT COUNT(*) AS n FROM passengers
