SELECT r.request_id, r.received_at, o.observed_at, r.PassengerId, o.Survived, r.Pclass, r.Name, r.Sex, r.Age,
       r.SibSp, r.Parch, r.Ticket, r.Fare, r.Cabin, r.Embarked
FROM (SELECT DISTINCT ON (request_id) * FROM boarding_feed) r
JOIN (SELECT DISTINCT ON (request_id) * FROM boarding_outcomes WHERE Survived IS NOT NULL) o ON o.request_id = r.request_id
