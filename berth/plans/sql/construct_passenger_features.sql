WITH parties AS (SELECT Ticket, COUNT(DISTINCT PassengerId) AS party_size FROM passengers GROUP BY Ticket)
SELECT PassengerId, Survived, NULLIF(trim(regexp_extract(Name, '^[^,]*,([^.]*)\.', 1)), '') AS title,
       CAST(SibSp AS BIGINT) + Parch + 1 AS family_size, NULLIF(substr(trim(Cabin), 1, 1), '') AS deck, party_size
FROM passengers JOIN parties USING (Ticket)
