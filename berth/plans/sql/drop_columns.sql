SELECT Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked FROM passengers
