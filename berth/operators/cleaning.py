"""Cleaning and encoding: rename, drop, drop incomplete rows, index categories.

The cleaning order matters: columns are dropped first, then incomplete rows,
then the category dictionaries are fitted on what remains.  Dropping rows
before the free-text columns would throw away every row with a missing cabin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berth.functions.columns import all_present, is_present
from berth.functions.quantiles import exact_quantile


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in place; entries naming a missing column are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns matched without regard to case; unknown names are ignored."""
    wanted = {n.lower() for n in names}
    keep = [c for c in df.columns if c.lower() not in wanted]
    return df.select(*keep)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows holding a null, or NaN in a floating column, in ``subset``.

    Empty strings and stray spellings are values, not missing.
    """
    cols = list(subset) if subset is not None else df.columns
    return df.where(all_present(df, cols))


def complete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows whose required columns all hold a value (no null, no NaN)."""
    return df.where(all_present(df, required))


def constant_column(df: DataFrame, name: str, value) -> DataFrame:
    """Append a literal column."""
    return df.withColumn(name, F.lit(value))


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count per (column, value) for each categorical column, one scan.

    Only non-null values are counted.
    """
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
               for c in columns]
    return (
        df.select(F.inline(F.array(*entries)))
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index per distinct value: most frequent first, ties in code-point order, from 0.0.

    The window runs over distinct values per column, which is the size of the
    dictionary itself, not of the table.
    """
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return (category_counts(df, columns)
            .withColumn("index", (F.row_number().over(order) - 1).cast("double"))
            .select("column", "value", "n", "index"))


def fit_indexers(df: DataFrame, columns: Sequence[str], suffix: str = "_index",
                 handle_invalid: str = "error") -> StringIndexerModel:
    """Fit one multi-column string indexer (one aggregation for all columns).

    Output columns carry nominal attribute metadata, so trees split them as
    sets of categories rather than by threshold.
    """
    indexer = StringIndexer(inputCols=list(columns), outputCols=[c + suffix for c in columns],
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    return indexer.fit(df)


def index_categories(model: StringIndexerModel, df: DataFrame, status_col: str | None = None) -> DataFrame:
    """Append ``<col>_index``; unseen values raise unless ``status_col`` is given.

    With ``status_col``, unseen values get null indexes and status 'unseen',
    other rows 'ok'; nothing passes silently.
    """
    if status_col is None:
        return model.setHandleInvalid("error").transform(df)
    keep = model.copy().setHandleInvalid("keep")
    out = keep.transform(df)
    sizes = [len(labels) for labels in model.labelsArray]
    unseen = F.lit(False)
    for name, size in zip(model.getOutputCols(), sizes):
        unseen = unseen | (F.col(name) >= F.lit(float(size)))
    out = out.withColumn(status_col, F.when(unseen, "unseen").otherwise("ok"))
    for name in model.getOutputCols():
        out = out.withColumn(name, F.when(F.col(status_col) == "ok", F.col(name)))
    return out


def assemble_features(df: DataFrame, columns: Sequence[str], out: str = "features",
                      as_array: bool = False) -> DataFrame:
    """Pack numeric columns into one vector in the given order.

    A null or NaN feature raises.  ``as_array`` gives ``array<double>`` instead
    of an ML vector, built directly from the columns.
    """
    if as_array:
        return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in columns]))
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="error").transform(df)


def feature_pipeline(df: DataFrame, stages: Sequence) -> PipelineModel:
    """Fit stages in order, each on the output of the previous one."""
    return Pipeline(stages=list(stages)).fit(df)


def clean_table(df: DataFrame, label: str, renames: Mapping[str, str], drops: Sequence[str],
                categorical: Sequence[str], key: str | None = None,
                ) -> tuple[DataFrame, StringIndexerModel]:
    """The cleaning job: rename, drop columns, drop incomplete rows, index categories,
    drop the source strings.

    ``key`` (if given) is carried through outside the features, so that keyed
    splits can use it; it is never one of the dropped columns.  Returns the
    clean rows and the fitted indexers, which scoring jobs reuse.
    """
    out = rename_columns(df, renames)
    drop = [d for d in drops if key is None or d.lower() != key.lower()]
    out = drop_columns(out, *drop)
    value_cols = [c for c in out.columns if c != key]
    out = drop_missing(out, value_cols)
    model = fit_indexers(out, categorical)
    out = model.transform(out).drop(*categorical)
    ordered = ([key] if key else []) + [c for c in out.columns if c != key]
    return out.select(*ordered), model


def impute_and_trim(df: DataFrame, impute: Sequence[str], trim: str, upper_q: float = 0.99,
                    key: str = "PassengerId", flag: str = "imputed") -> DataFrame:
    """Fill missing values with the lower median and drop rows above a quantile.

    Medians and the trim bound are exact order statistics (the value at rank
    ceil(q n)), found by distributed histogram refinement; only those scalars
    reach the driver and go back into the plan as literals.
    """
    medians = {c: exact_quantile(df, c, 0.5)[0] for c in impute}
    flag_col = F.lit(False)
    for c in impute:
        flag_col = flag_col | ~is_present(df, c)
    filled = df.withColumn(flag, flag_col)
    for c in impute:
        filled = filled.withColumn(c, F.when(is_present(df, c), F.col(c)).otherwise(F.lit(medians[c])))
    bound, _ = exact_quantile(filled, trim, upper_q)
    if bound is not None:
        filled = filled.where(F.col(trim) <= F.lit(bound))
    return filled.select(key, *impute, flag)
