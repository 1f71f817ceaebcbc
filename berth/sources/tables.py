"""Stored tables, per-user databases and SQL over them.

Tables are managed catalog tables in Parquet.  Parquet overwrite is not
atomic and a folder left behind by another session blocks a new table of the
same name, so databases are created at an explicit location that is fresh
for each run of a job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a Parquet table; naming the columns lets the scan prune the rest."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str | None, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}" if database else quote_ident(table)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create a database if it is missing; repeating is harmless."""
    stmt = f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}"
    if location:
        stmt += f" LOCATION '{location}'"
    spark.sql(stmt)
    return database


@contextmanager
def selected_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Let plain table names mean tables of ``database``; afterwards the session has its earlier database back."""
    earlier = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote_ident(database))
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(quote_ident(earlier))


def table_write(df: DataFrame, name: str, database: str | None = None,
                mode: str = "overwrite", fmt: str = "parquet") -> str:
    """Create or replace a managed table from ``df`` (append with mode='append').

    Overwrite replaces the table's rows, never appends them, and running the
    same write twice succeeds.
    """
    full = qualified(database, name)
    df.write.mode(mode).format(fmt).saveAsTable(full)
    return full


def replace_table(spark: SparkSession, df: DataFrame, name: str, database: str | None = None) -> str:
    """Replace a table with rows computed from it.

    The rows are written to a new folder in the database's location; then one
    catalog step points the table at it, so the table always exists, with
    either its old or its new rows.  Earlier files stay for jobs still reading
    them and go with the database.
    """
    full = qualified(database, name)
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{home.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(full)
    return full


def table_scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table by name."""
    return spark.read.table(qualified(database, name))


def cached_scan(df: DataFrame, eager: bool = True) -> DataFrame:
    """Keep a reused table in memory; with ``eager`` one count fills the cache.

    The caller releases it with ``df.unpersist()`` when done.
    """
    cached = df.cache()
    if eager:
        cached.count()
    return cached


def sql_query(spark: SparkSession, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders refer to the given DataFrames.

    Literal parameters go in ``args`` (``:name`` markers) so values are never
    pasted into the text.
    """
    return spark.sql(text, args=args, **frames)


def drop_tables(spark: SparkSession, database: str, tables: Iterable[str],
                cascade: bool = False) -> list[str]:
    """Drop the tables (missing ones are fine), then the database once empty.

    Returns the tables that existed and were dropped.  The database is kept
    when other tables remain in it, unless ``cascade`` is set.
    """
    dropped = []
    if not spark.catalog.databaseExists(database):
        return dropped
    for table in tables:
        if spark.catalog.tableExists(f"{quote_ident(database)}.{quote_ident(table)}"):
            dropped.append(table)
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    remaining = spark.catalog.listTables(database)
    if cascade or not [t for t in remaining if not t.isTemporary]:
        spark.sql(f"DROP DATABASE IF EXISTS {quote_ident(database)}"
                  + (" CASCADE" if cascade else ""))
    return dropped


def database_name(user: str | F.Column) -> F.Column:
    """Per-user database name: every character that is not an ASCII letter or
    digit becomes '_', then '_db' is appended.  Case is kept."""
    col = F.col(user) if isinstance(user, str) else user
    return F.concat(F.regexp_replace(col, "[^a-zA-Z0-9]", "_"), F.lit("_db"))
