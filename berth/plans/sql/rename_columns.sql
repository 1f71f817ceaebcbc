SELECT PassengerId, Survived, Pclass AS PassengerClass, Name, Sex, Age, SibSp AS SiblingsSpouses,
       Parch AS ParentsChildren, Ticket, Fare, Cabin, Embarked
FROM passengers
