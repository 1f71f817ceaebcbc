"""Exploration jobs over the raw passenger table.

Each function takes ``(spark, base)`` where ``base`` is the data folder and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth import layout
from berth.operators import cleaning, explore
from berth.plans import common
from berth.sources import tables

# The exploration report's SQL: counts by class and label, ordered by class.
CLASS_OUTCOME_SQL = """
SELECT Pclass, Survived, COUNT(*) AS n
FROM {passengers}
GROUP BY Pclass, Survived
ORDER BY Pclass ASC NULLS FIRST
"""


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the raw table and of the clean table."""
    raw = common.passengers(spark, base)
    return explore.stage_counts({"raw": raw, "clean": common.clean_raw(raw)})


def label_counts(spark: SparkSession, base: str) -> DataFrame:
    return explore.group_count(common.passengers(spark, base, [layout.LABEL]), layout.LABEL)


def label_by_sex_counts(spark: SparkSession, base: str) -> DataFrame:
    return explore.group_count(common.passengers(spark, base, ["Survived", "Sex"]), "Survived", "Sex")


def survival_summary_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts by label overall, by sex and by class, from one scan."""
    df = common.passengers(spark, base, ["Survived", "Sex", "Pclass"])
    return explore.breakdown_counts(df, "Survived", {"all": None, "sex": "Sex", "class": "Pclass"})


def sql_class_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return tables.sql_query(spark, CLASS_OUTCOME_SQL, passengers=common.passengers(spark, base))


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    return explore.describe_columns(common.passengers(spark, base))


def schema_profile(spark: SparkSession, base: str) -> DataFrame:
    return explore.schema_profile(common.passengers(spark, base))


def preview_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return explore.preview(common.passengers(spark, base), n, order_by=[layout.KEY])


def outcome_rate_by_feature(spark: SparkSession, base: str) -> DataFrame:
    df = common.passengers(spark, base, ["Survived", "Pclass", "Sex", "Embarked"])
    return explore.outcome_rate(df, "Survived", ["Pclass", "Sex", "Embarked"])


def approx_fare_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    df = common.passengers(spark, base, ["Fare", "Age"])
    return explore.approx_quantiles(df, ["Fare", "Age"], [0.01, 0.25, 0.5, 0.75, 0.99])


def approx_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    df = common.passengers(spark, base, ["Ticket", "Name", "Cabin"])
    return explore.approx_distinct(df, ["Ticket", "Name", "Cabin"])


def dedupe_passengers(spark: SparkSession, base: str) -> DataFrame:
    return explore.distinct_rows(common.passengers(spark, base))


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Store the raw table under a name, then read it back by name."""
    db, _ = common.work_database(spark, "scan")
    tables.table_write(common.passengers(spark, base), "passengers", db)
    return tables.table_scan(spark, "passengers", db)


def table_write_read_back(spark: SparkSession, base: str) -> DataFrame:
    """Overwrite the named table twice in a row, then read it."""
    db, _ = common.work_database(spark, "write")
    src = common.passengers(spark, base)
    tables.table_write(src, "passengers", db, mode="overwrite")
    tables.table_write(src, "passengers", db, mode="overwrite")
    return tables.table_scan(spark, "passengers", db)


def cached_scan(spark: SparkSession, base: str) -> DataFrame:
    """Cache the raw table, count it once to fill the cache, release it."""
    df = common.passengers(spark, base)
    cached = tables.cached_scan(df, eager=False)
    try:
        n = cached.count()
    finally:
        cached.unpersist()
    return spark.range(1).select(F.lit(n).cast("bigint").alias("n"))


def rename_columns(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.rename_columns(common.passengers(spark, base), layout.RENAMES)


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.drop_columns(common.passengers(spark, base), *layout.DROPPED)


def drop_missing(spark: SparkSession, base: str) -> DataFrame:
    df = cleaning.drop_columns(common.passengers(spark, base), *layout.DROPPED)
    return cleaning.drop_missing(df)


def validate_passenger_rows(spark: SparkSession, base: str) -> DataFrame:
    """Check rows against their value domains; store passing and breaking rows apart."""
    df = common.passengers(spark, base)
    rule = (
        F.when(F.col("Survived").isNotNull() & ~F.col("Survived").isin(0, 1), "label")
        .when(F.col("Pclass").isNull() | ~F.col("Pclass").isin(1, 2, 3), "class")
        .when(F.col("Embarked").isNotNull() & ~F.col("Embarked").isin("S", "C", "Q"), "port")
        .when(F.col("Sex").isNotNull() & ~F.col("Sex").isin("male", "female"), "sex")
        .when((F.col("Age") < 0) | (F.col("Fare") < 0), "negative")
    )
    checked = df.withColumn("rule", rule)
    db, _ = common.work_database(spark, "checked")
    tables.table_write(checked.where(F.col("rule").isNull()).drop("rule"), "passengers_checked", db)
    tables.table_write(checked.where(F.col("rule").isNotNull()), "passengers_quarantine", db)
    return tables.table_scan(spark, "passengers_quarantine", db).select(layout.KEY, "rule")
