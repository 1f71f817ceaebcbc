"""Ingestion jobs: delivered CSV files into the raw passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth import layout
from berth.operators import cleaning, trees, versions
from berth.plans import common
from berth.session import run_folder
from berth.sources import delivered_csv, tables


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return common.read(spark, base, "manifest_lines")


def first_file(lines: DataFrame) -> str:
    row = lines.agg(F.min("file_name").alias("f")).first()
    if row is None or row["f"] is None:
        raise ValueError("no delivered files")
    return row["f"]


def csv_scan(spark: SparkSession, base: str, file_name: str | None = None) -> DataFrame:
    """Write one delivered file out as CSV text and read it with the passenger schema.

    The schema is given, so the header line only names columns; it is left
    out of the written records and every part reads without a header.
    """
    lines = _lines(spark, base)
    name = file_name or first_file(lines)
    path = delivered_csv.write_delivered_file(lines, name, f"{run_folder(spark, 'csv')}/file")
    return delivered_csv.csv_scan(spark, path, layout.PASSENGER_SCHEMA, header=False)


def ingest_manifest_files(spark: SparkSession, base: str) -> DataFrame:
    """Parse every delivered file; quarantine bad lines; append good records to the raw table.

    Returns the good records with their file and line.
    """
    lines = _lines(spark, base)
    db, _ = common.work_database(spark, "ingest")
    return ingest_into(spark, lines, common.passengers(spark, base), db)


def ingest_into(spark: SparkSession, lines: DataFrame, raw: DataFrame, db: str) -> DataFrame:
    """Store ``raw`` as ``passengers_raw`` in ``db``, append the good delivered records, quarantine the other lines."""
    tables.table_write(raw.select(*layout.PASSENGER_COLUMNS), "passengers_raw", db)
    parsed = delivered_csv.parse_lines(lines)
    tables.table_write(parsed, "manifest_parsed", db)
    parsed = tables.table_scan(spark, "manifest_parsed", db)
    tables.table_write(parsed.where(~F.col("good")).select("file_name", "line_no", "line"),
                       "manifest_quarantine", db)
    good = parsed.where("good").select("file_name", "line_no", *layout.PASSENGER_COLUMNS)
    tables.table_write(good.select(*layout.PASSENGER_COLUMNS), "passengers_raw", db, mode="append")
    return good


def infer_manifest_schema(spark: SparkSession, base: str) -> DataFrame:
    """Column names and inferred types of every delivered file; stores the records under them, a table per layout."""
    lines, (db, _) = _lines(spark, base), common.work_database(spark, "inferred")
    tables.table_write(delivered_csv.infer_types(lines), "file_columns", db)
    found = tables.table_scan(spark, "file_columns", db)
    layouts = found.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("position", "column", "type"))).alias("columns"))
    tables.table_write(layouts.withColumn("layout", F.to_json("columns")), "file_layouts", db)
    layouts = tables.table_scan(spark, "file_layouts", db)
    for number, row in enumerate(layouts.dropDuplicates(["layout"]).orderBy("layout").toLocalIterator()):
        own = lines.join(layouts.where(F.col("layout") == row["layout"]).select("file_name"), "file_name", "left_semi")
        names, columns = {"file_name", "line_no"}, []
        for field in row["columns"]:
            name = field["column"] or f"column_{field['position']}"
            while name.lower() in names:
                name += "_"
            names.add(name.lower())
            columns.append((name, field["type"]))
        tables.table_write(delivered_csv.typed_records(own, columns), f"records_{number}", db)
    return found


def manifest_file_audit(spark: SparkSession, base: str) -> DataFrame:
    return delivered_csv.file_audit(_lines(spark, base))


def merge_by_key(target: DataFrame, updates: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert: the update with the largest ``order`` per key replaces the target row;
    new keys are inserted; target rows equal in key collapse to one.

    The winning update per key is found by an aggregation (partial per
    partition), then one full outer join on the key.
    """
    cols = [c for c in target.columns]
    winners = (updates.groupBy(key)
               .agg(F.max_by(F.struct(*[c for c in cols if c != key]), F.struct(*order)).alias("_u")))
    base = target.dropDuplicates([key])
    joined = base.alias("t").join(winners.alias("u"), key, "full")
    has_update = F.col("_u").isNotNull()
    return joined.select(*[F.col(key) if c == key else
                           F.when(has_update, F.col(f"_u.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                           for c in cols])


def upsert_into(spark: SparkSession, database: str, table: str, updates: DataFrame) -> DataFrame:
    """Merge good delivered records into a stored raw table by PassengerId, in place.

    Running it again with the same records changes nothing: each key already
    holds its winning record.
    """
    merged = merge_by_key(tables.table_scan(spark, table, database), updates, layout.KEY,
                          ["file_name", "line_no"])
    tables.replace_table(spark, merged, table, database)
    return tables.table_scan(spark, table, database)


def upsert_passengers_from_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Store the raw table, then merge the good manifest records into it by PassengerId."""
    good = delivered_csv.good_records(_lines(spark, base))
    db, _ = common.work_database(spark, "upsert")
    tables.table_write(common.passengers(spark, base), "passengers_raw", db)
    return upsert_into(spark, db, "passengers_raw", good).select(*layout.PASSENGER_COLUMNS)


def load_history(spark: SparkSession, database: str, lines: DataFrame) -> DataFrame:
    """Add delivered records to the stored ``passenger_states`` and derive ``passenger_history`` from them.

    Every good record is kept with its file and line, so files may be loaded in
    any order, and loading them again adds nothing.
    """
    states = tables.table_scan(spark, "passenger_states", database)
    same = ["file", "line_no", layout.KEY]
    new = delivered_csv.good_records(lines).withColumnRenamed("file_name", "file").join(states.select(*same), same, "left_anti")
    tables.table_write(new.select(*states.columns), "passenger_states", database, mode="append")
    values = [c for c in layout.PASSENGER_COLUMNS if c != layout.KEY]
    last = (tables.table_scan(spark, "passenger_states", database).groupBy(layout.KEY, "file")
            .agg(F.max_by(F.struct(*values), "line_no").alias("state")).select(layout.KEY, "file", "state.*"))
    tables.table_write(versions.record_versions(last, layout.KEY, "file", values), "passenger_history", database)
    return tables.table_scan(spark, "passenger_history", database)


def start_history(spark: SparkSession, database: str, raw: DataFrame) -> None:
    """Store the raw passenger rows as the first state of each record."""
    first = raw.dropDuplicates([layout.KEY]).select(
        F.lit(None).cast("string").alias("file"), F.lit(0).cast("bigint").alias("line_no"), *layout.PASSENGER_COLUMNS)
    tables.table_write(first, "passenger_states", database)


def passengers_as_of(history: DataFrame, file_name: str) -> DataFrame:
    """The raw passenger table as it stood after ``file_name``, from the stored history."""
    return versions.as_of_source(history, "file", file_name).select(*layout.PASSENGER_COLUMNS)


def passenger_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state of each passenger's record over all deliveries, with the files between which it held."""
    db, _ = common.work_database(spark, "history")
    start_history(spark, db, common.passengers(spark, base))
    return load_history(spark, db, _lines(spark, base))


def score_manifest_files(spark: SparkSession, base: str, artifact_id: int | None = None) -> DataFrame:
    """Parse delivered files, keep scorable records, score them with a saved tree."""
    a = artifact_id if artifact_id is not None else common.default_artifact(spark, base)
    tree = common.trees(spark, base, [a])[a]
    lines = _lines(spark, base)
    db, _ = common.work_database(spark, "score_files")
    parsed = delivered_csv.parse_lines(lines)
    tables.table_write(parsed, "manifest_parsed", db)
    parsed = tables.table_scan(spark, "manifest_parsed", db)
    tables.table_write(parsed.where(~F.col("good")).select("file_name", "line_no", "line"),
                       "manifest_quarantine", db)
    records = cleaning.complete_rows(parsed.where("good"), layout.SCORABLE)
    skipped = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")).join(
        records.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_scored")), "file_name", "left")
    tables.table_write(skipped.select("file_name", (F.col("n_lines") - F.coalesce("n_scored", F.lit(0))).alias("n_skipped")),
                       "manifest_skipped", db)
    scored = trees.tree_predict(records.select("file_name", "line_no", layout.KEY, *layout.SCORABLE),
                                tree, layout.TREE_FEATURES)
    tables.table_write(scored.select("file_name", "line_no", layout.KEY, "probability", "prediction"),
                       "manifest_predictions", db)
    return tables.table_scan(spark, "manifest_predictions", db)
