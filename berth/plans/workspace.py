"""Workspace jobs: per-user databases, dropping tables, tearing a workspace down."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth import layout
from berth.operators import registry
from berth.plans import common
from berth.session import run_folder
from berth.sources import tables


def user_databases(users: DataFrame) -> DataFrame:
    """Each user's database name, and whether another user shares it."""
    named = users.select("user_id", "user_name", tables.database_name("user_name").alias("database"))
    shared = Window.partitionBy("database")
    return named.withColumn("shared", F.count(F.lit(1)).over(shared) > 1)


def setup_user_database(spark: SparkSession, base: str) -> DataFrame:
    """Derive every user's database name and create each database if missing."""
    users = common.read(spark, base, "notebook_users", ["user_id", "user_name"])
    out = user_databases(users)
    root = run_folder(spark, "userdb")
    names = [r["database"] for r in out.select("database").distinct().collect()]
    # Catalog calls are driver round trips; a few in flight at once hide the latency.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda name: tables.create_database(spark, name, f"{root}/{name}.db"), names))
    return out


def open_user_workspace(spark: SparkSession, base: str, user_name: str | None = None) -> DataFrame:
    """Select a user's private database and store the raw and clean passenger tables in it by plain name.

    The default user is the one with the smallest id.  Running it again replaces both tables.
    """
    users = common.read(spark, base, "notebook_users", ["user_id", "user_name"])
    if user_name is None:
        user_name = users.agg(F.min_by("user_name", "user_id")).first()[0]
    name = spark.range(1).select(tables.database_name(F.lit(user_name))).first()[0]
    if not spark.catalog.databaseExists(tables.quote_ident(name)):
        tables.create_database(spark, name, f"{run_folder(spark, 'workspace')}/{name}.db")
    clean, _ = common.clean_passengers(common.passengers(spark, base))
    with tables.selected_database(spark, name):
        tables.table_write(common.passengers(spark, base), "passengers")
        tables.table_write(clean.select(*layout.CLEAN_COLUMNS), "passengers_clean")
        counts = [(name, table, tables.table_scan(spark, table).count()) for table in ("passengers", "passengers_clean")]
    return spark.createDataFrame(counts, "database string, table_name string, n_rows bigint")


def drop_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create a user's raw and clean tables, drop them (twice, the second time
    finding nothing), then drop the emptied database."""
    db = f"dropdemo_{uuid.uuid4().hex[:10]}_db"
    tables.create_database(spark, db, run_folder(spark, "drop"))
    raw = common.passengers(spark, base)
    clean, _ = common.clean_passengers(raw)
    tables.table_write(raw, "passengers_raw", db)
    tables.table_write(clean, "passengers_clean", db)
    names = ["passengers_raw", "passengers_clean", "passengers_missing"]
    first = tables.drop_tables(spark, db, names)
    second = tables.drop_tables(spark, db, names)
    rows = [(db, t, t in first, t in second, spark.catalog.databaseExists(db)) for t in names]
    schema = T.StructType([T.StructField("database", T.StringType()), T.StructField("table", T.StringType()),
                           T.StructField("dropped_first", T.BooleanType()),
                           T.StructField("dropped_second", T.BooleanType()),
                           T.StructField("database_exists", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def retire_model(events: DataFrame, name: str, start_seq: int) -> DataFrame:
    """Registry events that archive, then delete, every live version of ``name``, and last the model itself."""
    own = events.where(F.col("name") == name)
    live = registry.live_versions(registry.lifecycle(registry.annotate(own)))
    # Versions of a name are distinct integers from 1, so each gets its own two
    # seq values without numbering the rows through a single window.
    steps = live.select("name", "version").withColumn("_i", F.col("version").cast("bigint") - 1)
    archive = steps.select((F.lit(start_seq) + 2 * F.col("_i")).cast("bigint").alias("seq"), "name",
                           F.lit("transition").alias("action"), F.col("version"),
                           F.lit("Archived").alias("stage"), F.lit(None).cast("string").alias("source"))
    delete = steps.select((F.lit(start_seq) + 2 * F.col("_i") + 1).cast("bigint").alias("seq"), "name",
                          F.lit("delete_version").alias("action"), F.col("version"),
                          F.lit(None).cast("string").alias("stage"), F.lit(None).cast("string").alias("source"))
    # No name has more versions than registrations, so this seq lies behind all the others.
    model = (own.agg(F.count_if(F.col("action") == "register").alias("_n"))
             .select((F.lit(start_seq) + 2 * F.col("_n")).cast("bigint").alias("seq"), F.lit(name).alias("name"),
                     F.lit("delete_model").alias("action"), F.lit(None).cast("int").alias("version"),
                     F.lit(None).cast("string").alias("stage"), F.lit(None).cast("string").alias("source")))
    return archive.unionByName(delete).unionByName(model)


def teardown_workspace(spark: SparkSession, base: str, model: str = "survival-classifier") -> DataFrame:
    """Tear down one user's workspace: drop its tables and database, remove the
    files this run wrote, and delete every version of the model so none stays live.

    Returns the versions of ``model`` still live afterwards (none).
    """
    users = user_databases(common.read(spark, base, "notebook_users", ["user_id", "user_name"]))
    existing = {d.name for d in spark.catalog.listDatabases()}
    candidates = sorted(r["database"] for r in users.select("database").distinct().collect())
    # Tear down only a database this run creates, never one another job made.
    fresh = [d for d in candidates if d not in existing]
    db = fresh[0] if fresh else f"workspace_{uuid.uuid4().hex[:10]}_db"
    root = run_folder(spark, "workspace")
    tables.create_database(spark, db, f"{root}/{db}.db")
    tables.table_write(common.passengers(spark, base, [layout.KEY, layout.LABEL]), "passengers_raw", db)
    tables.drop_tables(spark, db, ["passengers_raw", "passengers_clean"], cascade=True)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    events = common.read(spark, base, "registry_events", ["seq", "name", "action", "version", "stage", "source"])
    start = int(events.agg(F.max("seq")).first()[0] or 0) + 1
    retire = retire_model(events, model, start)
    appended = f"{run_folder(spark, 'registry')}/registry_appended"
    retire.write.mode("append").parquet(appended)
    log = events.unionByName(spark.read.parquet(appended)).where(F.col("name") == model)
    return registry.live_versions(registry.lifecycle(registry.annotate(log))).select("name", "version", "stage")
