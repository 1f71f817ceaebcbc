WITH r AS (
  SELECT request_id, first(sender) AS sender, COUNT(*) AS copies,
         MAX(CASE WHEN Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL
                   AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL THEN 1 ELSE 0 END) AS scorable,
         MAX(CASE WHEN epoch_us(received_at) - epoch_us(requested_at) > 600000000 THEN 1 ELSE 0 END) AS late
  FROM boarding_feed GROUP BY request_id)
SELECT sender, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_requests,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS n_resent, CAST(SUM(scorable) AS BIGINT) AS n_scorable,
       CAST(SUM(late) AS BIGINT) AS n_late
FROM r GROUP BY sender
