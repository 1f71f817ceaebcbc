SELECT DISTINCT ON (request_id) request_id, requested_at, received_at, sender, PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked FROM boarding_feed
