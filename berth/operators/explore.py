"""Exploration: counts, contingency tables, column profiles and previews.

Every profile is a single aggregation over the table (partial aggregation on
each partition, then a small final merge), reshaped into rows afterwards, so
a profile costs one scan however many columns it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth.functions.columns import is_missing, parse_double

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def row_count(df: DataFrame) -> DataFrame:
    """One row ``n``: all rows, exact repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count (e.g. raw and clean)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_count(df: DataFrame, *keys: str) -> DataFrame:
    """Long-form contingency table: one row per key combination present.

    Null is a group of its own; empty cells are absent.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def ordered_counts(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Grouped counts sorted by ``order_by`` ascending (nulls first)."""
    return group_count(df, *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])


def breakdown_counts(df: DataFrame, label: str, breakdowns: dict[str, str | None]) -> DataFrame:
    """Counts by label overall and by label within each breakdown column.

    ``breakdowns`` maps a breakdown name to a column (None for the overall
    count).  Values are written as text.  All breakdowns come from one scan:
    the rows are expanded once per breakdown inside the scan stage and
    aggregated together.
    """
    entries = [F.struct(F.lit(name).alias("breakdown"),
                        (F.col(col).cast("string") if col else F.lit(None).cast("string")).alias("value"))
               for name, col in breakdowns.items()]
    return (
        df.select(F.col(label), F.inline(F.array(*entries)))
        .groupBy("breakdown", "value", label)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("breakdown", "value", label, "n")
    )


def column_mean(df: DataFrame, col: str, alias: str = "mean") -> DataFrame:
    """One row: mean of the non-null values (null when there are none)."""
    return df.agg(F.avg(F.col(col).cast("double")).alias(alias))


def outcome_rate(df: DataFrame, label: str, features: Sequence[str], positive: int = 1) -> DataFrame:
    """Label rate and count per value of each feature, from one scan.

    Rows with a null label are left out; null feature values form a group.
    """
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
               for f in features]
    return (
        df.where(F.col(label).isNotNull())
        .select(F.col(label), F.inline(F.array(*entries)))
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"),
             F.count_if(F.col(label) == positive).alias("survivors"))
        .withColumn("rate", F.col("survivors") / F.col("n"))
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Summary statistics per numeric or string column, in table order.

    count: non-null values (NaN counts); mean and sample stddev over non-null
    values, for strings over the values that parse as numbers; min and max
    as text, numeric order for numbers (NaN above all) and code-point order
    for strings.  One aggregation computes every column's statistics.
    """
    cols = [f for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) or isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, f in enumerate(cols):
        c = F.col(f.name)
        num = parse_double(c) if isinstance(f.dataType, T.StringType) else c.cast("double")
        aggs += [F.count(c).alias(f"c{i}"), F.avg(num).alias(f"m{i}"),
                 F.stddev_samp(num).alias(f"s{i}"),
                 F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").alias("count"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, f in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def schema_profile(df: DataFrame) -> DataFrame:
    """The schema as rows: position (from 1), column, SQL type, missing count.

    Missing means null, or NaN for floating columns.  One aggregation.
    """
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(is_missing(df, f.name)).alias(f"x{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"x{i}").cast("bigint").alias("n_missing"))
            for i, f in enumerate(fields)]
    return wide.select(F.inline(F.array(*rows)))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order (top-k, no full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     relative_error: float = 0.0001) -> DataFrame:
    """Approximate quantiles per column over non-null, non-NaN values.

    ``percentile_approx`` keeps a mergeable sketch per partition, so all the
    columns cost one scan and a merge of small sketches, never a sort.  Each
    returned value is a value of the column whose rank is within
    ``relative_error * n`` of the exact rank.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = []
    for i, col in enumerate(columns):
        c = F.col(col).cast("double")
        valid = c.isNotNull() & ~F.isnan(c)
        aggs += [F.percentile_approx(F.when(valid, c), list(probs), accuracy).alias(f"v{i}"),
                 F.count_if(valid).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, col in enumerate(columns):
        for j, p in enumerate(probs):
            rows.append(F.struct(F.lit(col).alias("column"), F.lit(float(p)).alias("q"),
                                 F.get(F.col(f"v{i}"), j).alias("value"),
                                 F.col(f"n{i}").cast("bigint").alias("n")))
    return wide.select(F.inline(F.array(*rows)))


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ distinct-count estimates with exact non-null counts, one scan.

    The default relative standard deviation of 1.5% (8,192 registers per
    column) keeps a 5% error bound more than four deviations away.
    """
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(columns)],
                  *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"d{i}").alias("approx_distinct"),
                     F.col(f"n{i}").alias("n_non_null")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def distinct_rows(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """One row per distinct row with how many times it occurred.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
