"""Cleaning, encoding and splitting jobs over the passenger table."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth import layout
from berth.functions.lookup import look_up
from berth.operators import cleaning, explore, metrics, splits
from berth.plans import common
from berth.sources import tables


def clean_passengers_table(spark: SparkSession, base: str) -> DataFrame:
    """The cleaning job: store the clean table and its dictionaries, read it back."""
    clean, model = common.clean_passengers(common.passengers(spark, base))
    db, location = common.work_database(spark, "clean")
    tables.table_write(clean, "passengers_clean", db)
    model.write().overwrite().save(f"{location}/indexers")
    return tables.table_scan(spark, "passengers_clean", db).select(*layout.CLEAN_COLUMNS)


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Every clean column but the label, chosen by name."""
    clean, _ = common.clean_passengers(common.passengers(spark, base))
    return clean.select(*[c for c in layout.CLEAN_COLUMNS if c != layout.LABEL])


def category_dictionary(spark: SparkSession, base: str) -> DataFrame:
    clean = common.clean_raw(common.passengers(spark, base))
    return cleaning.category_dictionary(clean, layout.CATEGORICAL)


def index_categories(spark: SparkSession, base: str) -> DataFrame:
    """Index Sex and Embarked of feed rows with dictionaries fitted on clean rows."""
    clean = common.clean_raw(common.passengers(spark, base, layout.REQUIRED))
    model = cleaning.fit_indexers(clean, layout.CATEGORICAL)
    feed = common.read(spark, base, "boarding_feed", ["request_id", "Sex", "Embarked"])
    feed = feed.where(F.col("Sex").isNotNull() & F.col("Embarked").isNotNull())
    out = cleaning.index_categories(model, feed, status_col="status")
    return out.select("request_id", "Sex_index", "Embarked_index", "status")


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    clean, _ = common.clean_passengers(common.passengers(spark, base))
    out = cleaning.assemble_features(clean, layout.FEATURES, as_array=True)
    return out.select(layout.KEY, layout.LABEL, "features")


def feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of numeric clean columns, to choose features and spot redundant ones.

    All pairs are aggregated in one pass.  A column with a single value correlates with nothing (null).
    """
    clean, _ = common.clean_passengers(common.passengers(spark, base))
    columns = [layout.LABEL, *layout.FEATURES]
    value = {c: F.col(c).cast("double") for c in columns}
    varies = {c: F.min(value[c]) < F.max(value[c]) for c in columns}
    pairs = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                      F.when(varies[a] & varies[b], F.corr(value[a], value[b])).alias("correlation"))
             for i, a in enumerate(columns) for b in columns[i + 1:]]
    return clean.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def construct_passenger_features(spark: SparkSession, base: str) -> DataFrame:
    """Title, family size, deck and travelling party of every passenger, for the next model.

    A party is everyone on the same ticket.  Its size is counted once per ticket
    and looked up, which holds when one ticket has a large share of all rows.
    """
    rows = common.passengers(spark, base, [layout.KEY, layout.LABEL, "Name", "SibSp", "Parch", "Cabin", "Ticket"])
    parties = rows.groupBy("Ticket").agg(F.count_distinct(layout.KEY).alias("party_size"), F.count("*").alias("uses"))
    title = F.trim(F.regexp_extract("Name", r"^[^,]*,([^.]*)\.", 1))
    return look_up(rows, parties, "Ticket", "uses", rows.count()).select(
        layout.KEY, layout.LABEL, F.nullif(title, F.lit("")).alias("title"),
        (F.col("SibSp").cast("bigint") + F.col("Parch") + 1).alias("family_size"),
        F.nullif(F.substring(F.trim("Cabin"), 1, 1), F.lit("")).alias("deck"), "party_size")


def staged_feature_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit indexers and the assembler as one staged pipeline and apply it."""
    df = common.clean_raw(common.passengers(spark, base))
    df = cleaning.rename_columns(df, layout.RENAMES)
    stages = [StringIndexer(inputCols=layout.CATEGORICAL,
                            outputCols=[c + "_index" for c in layout.CATEGORICAL]),
              VectorAssembler(inputCols=layout.FEATURES, outputCol="features")]
    model = cleaning.feature_pipeline(df, stages)
    return model.transform(df).select(layout.KEY, layout.LABEL,
                                       vector_to_array("features").alias("features"))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    clean = common.clean_rows(spark, base)
    return common.keyed(clean).select(layout.KEY, "bucket", "part")


def keyed_fold_assignment(spark: SparkSession, base: str) -> DataFrame:
    clean = common.clean_rows(spark, base)
    train = common.train_part(clean)
    return splits.keyed_folds(train, layout.KEY).select(layout.KEY, layout.LABEL, "fold")


def split_label_counts(spark: SparkSession, base: str) -> DataFrame:
    clean = common.clean_rows(spark, base)
    return explore.group_count(common.keyed(clean), "part", layout.LABEL)


def training_label_mean(spark: SparkSession, base: str) -> DataFrame:
    clean = common.clean_rows(spark, base)
    return explore.column_mean(common.train_part(clean), layout.LABEL)


def constant_prediction_column(spark: SparkSession, base: str, value: float = 0.0) -> DataFrame:
    clean = common.clean_rows(spark, base)
    test = common.test_part(clean).select(layout.KEY, layout.LABEL)
    return cleaning.constant_column(test, "prediction", float(value))


def baseline_predict(spark: SparkSession, base: str) -> DataFrame:
    clean = common.clean_rows(spark, base)
    out = metrics.baseline_predict(common.train_part(clean), common.test_part(clean), layout.LABEL)
    return out.select(layout.KEY, layout.LABEL, "prediction")


def mean_fare_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Regression baseline: training mean Fare and its RMSE on test rows."""
    clean = common.clean_rows(spark, base)
    mean = common.train_part(clean).agg(F.avg("Fare").alias("m")).first()["m"]
    err = metrics.rmse_against_constant(common.test_part(clean), "Fare", mean)
    return err.select(F.lit(mean).cast("double").alias("train_mean"), "n_test", "rmse")


def impute_and_trim_outliers(spark: SparkSession, base: str) -> DataFrame:
    df = common.passengers(spark, base, [layout.KEY, "Survived", "Pclass", "Sex", "Embarked", "Age", "Fare"])
    df = cleaning.complete_rows(df, ["Survived", "Pclass", "Sex", "Embarked"])
    return cleaning.impute_and_trim(df, ["Age", "Fare"], "Fare", 0.99, key=layout.KEY)
