"""Delivered CSV files stored as one row per line.

Delivered files arrive as rows ``(file_name, line_no, line)``.  Parsing them
as columns keeps every step distributed: a file never has to pass through one
task, and a bad line is quarantined with its file and line number instead of
failing the load.

Parsing rules (RFC 4180 style, as the delivering systems write them):

* line 1 of each file is the header; a leading byte-order mark and a trailing
  carriage return are removed from every line; empty lines are skipped;
* fields split on commas outside double quotes; a quoted field drops its
  quotes and turns doubled quotes into one; an empty field is null;
* a record is good when it has exactly as many fields as the schema, its key
  is non-empty and every non-empty numeric field parses in its column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth.functions.columns import parse_double
from berth.layout import KEY, PASSENGER_SCHEMA

# One CSV field: either a quoted field (doubled quotes inside) or any run of
# non-comma characters, each preceded by a comma (a comma is put before the
# line, so an empty first field still yields a match).  Possessive
# quantifiers keep the matcher from recursing once per character, so fields
# of several kilobytes parse in constant stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Types that a delivered column can have, from the narrowest.
INFERRED = ("int", "bigint", "double", "string")

# The byte-order mark some delivering systems put at the start of a file.
BOM = "\ufeff"


def clean_line(line: str | Column = "line") -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(col, "^" + BOM, ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Array of field values; empty unquoted fields become null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')
        return F.when(quoted, inner).when(x == "", F.lit(None)).otherwise(x)

    return F.transform(raw, unquote)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a file delivered twice counts once."""
    return lines.dropDuplicates(["file_name", "line_no"])


def _typed(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return field
    return parse_double(field) if isinstance(dtype, T.DoubleType) else field.try_cast(dtype)


def parse_lines(lines: DataFrame, schema: T.StructType = PASSENGER_SCHEMA,
                key: str = KEY) -> DataFrame:
    """Type every record line of every file.

    Returns one row per distinct non-header, non-blank line with
    ``file_name, line_no, line`` (the text as delivered), ``good`` and the typed
    schema columns (null where a field is missing or does not parse).
    """
    text = clean_line("line")
    parsed = (
        distinct_lines(lines)
        .where(F.col("line_no") > 1)
        .withColumn("_text", text)
        .where(F.col("_text") != "")
        .withColumn("_fields", split_fields(F.col("_text")))
    )
    typed = []
    checks = [F.size("_fields") == len(schema.fields)]
    for i, field in enumerate(schema.fields):
        value = F.get(F.col("_fields"), i)
        cast = _typed(value, field.dataType)
        typed.append(cast.alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            checks.append(value.isNull() | cast.isNotNull())
        if field.name == key:
            checks.append(value.isNotNull())
    good = checks[0]
    for c in checks[1:]:
        good = good & c
    return parsed.select("file_name", "line_no", "line", good.alias("good"), *typed)


def good_records(lines: DataFrame, schema: T.StructType = PASSENGER_SCHEMA,
                 key: str = KEY) -> DataFrame:
    """Good records: ``file_name, line_no`` then the schema columns."""
    return (parse_lines(lines, schema, key).where("good")
            .select("file_name", "line_no", *[f.name for f in schema.fields]))


def bad_lines(lines: DataFrame, schema: T.StructType = PASSENGER_SCHEMA,
              key: str = KEY) -> DataFrame:
    """Quarantine: record lines that do not parse, with file, line number and text."""
    return parse_lines(lines, schema, key).where(~F.col("good")).select("file_name", "line_no", "line")


def file_audit(lines: DataFrame, schema: T.StructType = PASSENGER_SCHEMA, key: str = KEY) -> DataFrame:
    """Per delivered file: line counts, good/bad/blank records, repeat deliveries,
    byte-order mark and carriage-return line ends.

    Two aggregations keyed by file (one over raw rows for delivery counts and
    line-end flags, one over parsed lines) joined on the file name.
    """
    raw = (
        lines.groupBy("file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.max(F.col("line").endswith("\r").cast("int")).alias("cr"),
             F.max(F.col("line").startswith(BOM).cast("int")).alias("bom"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_lines"),
             F.max("copies").alias("delivered"),
             (F.max(F.when(F.col("line_no") == 1, F.col("bom"))) == 1).alias("has_bom"),
             (F.max("cr") == 1).alias("crlf"))
    )
    blank = (
        distinct_lines(lines)
        .where((F.col("line_no") > 1) & (F.regexp_replace("line", "\r$", "") == ""))
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_blank"))
    )
    parsed = (
        parse_lines(lines, schema, key)
        .groupBy("file_name")
        .agg(F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"))
    )
    return (
        raw.join(parsed, "file_name", "left").join(blank, "file_name", "left")
        .select("file_name", "n_lines",
                F.coalesce("n_good", F.lit(0)).cast("bigint").alias("n_good"),
                F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
                F.coalesce("n_blank", F.lit(0)).cast("bigint").alias("n_blank"),
                "delivered", F.coalesce("has_bom", F.lit(False)).alias("has_bom"), "crlf")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """(file_name, position, column, type) per header field of every file, typed by all its non-empty values.

    The type is the first of int, bigint, double and string that fits them all;
    a value with outer blanks and a column without values are strings.  Short
    records count for the fields they have; fields beyond the header's do not
    count.  Kinds are numbered by width, so one maximum per column decides.
    """
    fields = (distinct_lines(lines).withColumn("_text", clean_line("line")).where(F.col("_text") != "")
              .select("file_name", "line_no", F.posexplode(split_fields(F.col("_text"))).alias("position", "value")))
    value = F.col("value")
    width = (F.when(value.rlike(r"^[+-]?\d+$") & value.try_cast("int").isNotNull(), 0)
             .when(value.rlike(r"^[+-]?\d+$") & value.try_cast("bigint").isNotNull(), 1)
             .when(value.rlike(r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$"), 2).otherwise(3))
    header = F.col("line_no") == 1
    found = fields.groupBy("file_name", "position").agg(
        F.max(F.when(header, F.coalesce("value", F.lit("")))).alias("column"),
        F.max(F.when(~header & value.isNotNull() & (value != ""), width)).alias("width"))
    return found.where("column is not null").select(
        "file_name", (F.col("position") + 1).alias("position"), "column",
        F.get(F.array(*(F.lit(t) for t in INFERRED)), F.coalesce("width", F.lit(3))).alias("type"))


def typed_records(lines: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """The records of ``lines`` with file_name and line_no, under the given (name, type) pairs.

    A field that is missing, or that does not fit its type, is null.
    """
    fields = split_fields(clean_line("line"))
    records = distinct_lines(lines).where((F.col("line_no") > 1) & (clean_line("line") != "")).withColumn("_fields", fields)
    return records.select("file_name", "line_no", *(F.get("_fields", F.lit(i)).try_cast(kind).alias(name)
                                                    for i, (name, kind) in enumerate(columns)))


def write_delivered_file(lines: DataFrame, file_name: str, path: str, lines_per_part: int = 2_000_000) -> str:
    """Write one delivered file's records back out as CSV text, in ``line_no`` order.

    A repeated (file_name, line_no) is written once.  The header (line 1) is
    left out, so the folder reads back with the schema given and no header
    line in any part; records are range-partitioned by line number into
    ordered part files of about ``lines_per_part`` lines, so a large file is
    written by many tasks.
    """
    one = (lines.where(F.col("file_name") == file_name).dropDuplicates(["line_no"])
           .where(F.col("line_no") > 1)
           .select("line_no", clean_line("line").alias("value")))
    n = one.count()
    parts = max(1, -(-n // lines_per_part))
    (one.repartitionByRange(parts, "line_no").sortWithinPartitions("line_no").select("value")
     .write.mode("overwrite").text(path))
    return path


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = PASSENGER_SCHEMA,
             header: bool = True, sep: str = ",") -> DataFrame:
    """Read delimited text with a header.

    With a schema, fields that do not parse in their column type become null
    and the row is kept; short records get nulls and extra fields are ignored.
    Without one, types are inferred (an extra pass over the data).  The quote
    escape is a doubled quote, so quoted commas and quotes survive.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
              .option("nanValue", "NaN").option("enforceSchema", True))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
