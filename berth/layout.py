"""The passenger-survival layout: column names, types and the feature set.

Operators take column names as arguments; this module only supplies the
defaults of the passenger workflow so that jobs and queries agree on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "Survived"
KEY = "PassengerId"

# The raw passenger table, in table order.
PASSENGER_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
])
PASSENGER_COLUMNS = [f.name for f in PASSENGER_SCHEMA.fields]

# Long names given to three raw columns by the cleaning job.
RENAMES = {"Pclass": "PassengerClass", "SibSp": "SiblingsSpouses", "Parch": "ParentsChildren"}

# Id and free-text columns removed before cleaning (names match without regard to case).
DROPPED = ["PassengerID", "Name", "Ticket", "Cabin"]

# String columns turned into category indexes.
CATEGORICAL = ["Sex", "Embarked"]

# Columns that must hold a value for a row to be clean, in raw names.
REQUIRED = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare", "Sex", "Embarked"]

# Columns that must hold a value for an unlabelled row to be scorable.
SCORABLE = ["Pclass", "Age", "SibSp", "Parch", "Fare", "Sex", "Embarked"]

# The seven model features, in vector order, as named in the clean table.
FEATURES = ["PassengerClass", "Age", "SiblingsSpouses", "ParentsChildren", "Fare",
            "Sex_index", "Embarked_index"]

# Tree features as stored with saved trees, mapped to raw passenger columns.
TREE_FEATURES = {
    "PassengerClass": "Pclass",
    "Age": "Age",
    "SiblingsSpouses": "SibSp",
    "ParentsChildren": "Parch",
    "Fare": "Fare",
    "Sex": "Sex",
    "Embarked": "Embarked",
}

# Clean table columns, in order.
CLEAN_COLUMNS = ["PassengerId", "Survived", "PassengerClass", "Age", "SiblingsSpouses",
                 "ParentsChildren", "Fare", "Sex_index", "Embarked_index"]

# Registry stages as written, keyed by their lower-case form.
STAGES = {"none": "None", "staging": "Staging", "production": "Production", "archived": "Archived"}

# The boarding feed: request columns followed by the passenger feature columns.
FEED_COLUMNS = ["request_id", "requested_at", "received_at", "sender", "PassengerId",
                "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
                "Cabin", "Embarked"]


def table_path(base: str, name: str) -> str:
    """Location of a stored Parquet table under a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"
