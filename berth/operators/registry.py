"""Model registry history: an append-only log of registrations, stage
transitions and deletions, replayed as tables.

Log rows are ``seq, logged_at, name, action, version, stage, source`` with
``action`` one of register, transition, delete_version, delete_model.  Rules:

* rows equal in seq count once; registrations of a name are versions
  1, 2, ... in seq order, never reused;
* a version is deleted by the first later delete_version naming it or the
  first later delete_model of its name (a delete_model removes only versions
  registered before it);
* a version's stage is the stage of its last transition after its
  registration and before its deletion (case ignored; None, Staging,
  Production, Archived), else None; other transitions are ignored.

Per-name running counts use the blocked scan of ``berth.functions.scan``, so
a model name holding a large share of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions import scan
from berth.layout import STAGES
from berth.session import cut_lineage


def canonical_stage(col: str | Column = "stage") -> Column:
    """The stage as written (None, Staging, Production, Archived), null if not a stage."""
    c = F.col(col) if isinstance(col, str) else col
    low = F.lower(c)
    out = F.lit(None).cast("string")
    for key, name in reversed(list(STAGES.items())):
        out = F.when(low == key, F.lit(name)).otherwise(out)
    return out


def with_named_stages(events: DataFrame) -> DataFrame:
    """The log with a transition to no stage written as one to the stage None."""
    return events.withColumn("stage", F.when(F.col("action") == "transition", F.coalesce("stage", F.lit("None"))).otherwise(F.col("stage")))


def dedupe(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["seq"])


def annotate(events: DataFrame) -> DataFrame:
    """Each event with ``n_registered`` (registrations of its name up to and
    including it), ``next_model_delete`` (seq of the next delete_model of its
    name after it), ``event_rank`` (its position among its name's events) and
    ``stage_name`` (canonical stage).

    The distinct events and the annotated result are checkpointed (written to
    the checkpoint folder), so the several joins that replay the log read
    materialized rows instead of recomputing the running aggregates.
    """
    ev = cut_lineage(dedupe(events).select("seq", "name", "action", "version", "stage", "source"))
    ev = scan.running_many(ev, ["name"], "seq", [
        {"value": (F.col("action") == "register").cast("long"), "how": "sum", "out": "n_registered"},
        {"value": F.when(F.col("action") == "delete_model", F.col("seq")), "how": "min",
         "out": "next_model_delete", "inclusive": False, "reverse": True},
        {"value": F.lit(1).cast("long"), "how": "sum", "out": "event_rank"},
    ], materialize=False)
    return cut_lineage(ev.withColumn("stage_name", canonical_stage("stage")))


def registrations(annotated: DataFrame) -> DataFrame:
    """One row per registration: name, version, source, registered_seq."""
    return (annotated.where(F.col("action") == "register")
            .select("name", F.col("n_registered").cast("int").alias("version"), "source",
                    F.col("seq").alias("registered_seq"), "next_model_delete"))


def lifecycle(annotated: DataFrame) -> DataFrame:
    """One row per registered version: stage, stage_seq, deleted, deleted_seq, source.

    Joins are keyed by (name, version): one registration row meets that
    version's own events only, never all events of the name.
    """
    regs = registrations(annotated)
    del_v = (annotated.where(F.col("action") == "delete_version")
             .select("name", "version", F.col("seq").alias("dseq"))
             .join(regs.select("name", "version", "registered_seq"), ["name", "version"])
             .where(F.col("dseq") > F.col("registered_seq"))
             .groupBy("name", "version").agg(F.min("dseq").alias("version_delete")))
    versions = (regs.join(del_v, ["name", "version"], "left")
                .withColumn("deleted_seq", F.least("version_delete", "next_model_delete"))
                .drop("version_delete", "next_model_delete"))
    trans = (annotated.where((F.col("action") == "transition") & F.col("stage_name").isNotNull())
             .select("name", "version", F.col("seq").alias("tseq"), "stage_name"))
    valid = (trans.join(versions.select("name", "version", "registered_seq", "deleted_seq"),
                        ["name", "version"])
             .where((F.col("tseq") > F.col("registered_seq"))
                    & (F.col("deleted_seq").isNull() | (F.col("tseq") < F.col("deleted_seq")))))
    current = (valid.groupBy("name", "version")
               .agg(F.max_by("stage_name", "tseq").alias("_stage"), F.max("tseq").alias("stage_seq")))
    return (versions.join(current, ["name", "version"], "left")
            .select("name", "version", F.coalesce("_stage", F.lit("None")).alias("stage"), "stage_seq",
                    F.col("deleted_seq").isNotNull().alias("deleted"), "deleted_seq", "source",
                    "registered_seq"))


def valid_transitions(annotated: DataFrame, life: DataFrame) -> DataFrame:
    """Transitions that take effect: after registration, before deletion, known stage."""
    trans = (annotated.where((F.col("action") == "transition") & F.col("stage_name").isNotNull())
             .select("name", "version", "seq", "stage_name"))
    return (trans.join(life.select("name", "version", "registered_seq", "deleted_seq"), ["name", "version"])
            .where((F.col("seq") > F.col("registered_seq"))
                   & (F.col("deleted_seq").isNull() | (F.col("seq") < F.col("deleted_seq")))))


def live_versions(life: DataFrame) -> DataFrame:
    return life.where(~F.col("deleted"))


def latest_versions(life: DataFrame) -> DataFrame:
    """Largest live version per (name, stage)."""
    return live_versions(life).groupBy("name", "stage").agg(F.max("version").alias("version"))


def latest_in_stage(life: DataFrame, name: str, stage: str = "Production"):
    """(version, source) of the largest live version of ``name`` in ``stage``; raises if none."""
    row = (live_versions(life).where((F.col("name") == name) & (F.col("stage") == stage))
           .orderBy(F.col("version").desc()).limit(1).collect())
    if not row:
        raise LookupError(f"model {name!r} has no live version in stage {stage!r}")
    return int(row[0]["version"]), row[0]["source"]


def audit(annotated: DataFrame, life: DataFrame) -> DataFrame:
    """Flag transitions and version deletions naming versions not registered
    yet, already deleted, or with an unknown stage (first problem wins)."""
    ev = annotated.where(F.col("action").isin("transition", "delete_version"))
    joined = ev.join(life.select("name", "version", "registered_seq", "deleted_seq"),
                     ["name", "version"], "left")
    unregistered = (F.col("version").isNull() | F.col("registered_seq").isNull()
                    | (F.col("registered_seq") > F.col("seq")))
    deleted = F.col("deleted_seq").isNotNull() & (F.col("deleted_seq") < F.col("seq"))
    bad_stage = ((F.col("action") == "transition") & F.col("stage").isNotNull()
                 & F.col("stage_name").isNull())
    problem = (F.when(unregistered, "unregistered").when(deleted, "deleted")
               .when(bad_stage, "bad_stage"))
    return joined.withColumn("problem", problem).select("seq", "name", "action", "version", "stage",
                                                        "source", "problem")


def production_timeline(annotated: DataFrame, life: DataFrame, stage: str = "Production") -> DataFrame:
    """After each event, the largest live version of its name in ``stage``.

    A version is in the stage over a run of events: from a valid transition
    into the stage up to (not including) its next valid transition or its
    deletion.  Each run becomes an interval of event ranks within the name;
    intervals are cut into aligned power-of-two blocks (at most two per
    level) and every event looks up the blocks containing it, one per level.
    Work is O(events x levels) with equi-joins only: no per-name window over
    raw events and no pairing of events with intervals.
    """
    ev = annotated.select("seq", "name", "action", F.col("event_rank").alias("r"))
    moves = valid_transitions(annotated, life).select("name", "version", "seq", "stage_name")
    moves = scan.running(moves, ["name", "version"], "seq", F.col("seq"), how="min",
                         out="next_move", inclusive=False, reverse=True)
    ends = moves.join(life.select("name", "version", "deleted_seq"), ["name", "version"])
    runs = (ends.where(F.col("stage_name") == stage)
            .select("name", "version", F.col("seq").alias("start"),
                    F.least("next_move", "deleted_seq").alias("end")))
    ranks = ev.select("name", "seq", "r")
    top = ev.agg(F.max("r").alias("m")).first()["m"] or 0
    levels = max(1, int(top + 1).bit_length())
    open_end = 1 << levels
    runs = (runs.join(ranks.withColumnsRenamed({"seq": "start", "r": "lo"}), ["name", "start"])
            .join(ranks.withColumnsRenamed({"seq": "end", "r": "hi"}), ["name", "end"], "left")
            .select("name", "version", "lo", F.coalesce("hi", F.lit(open_end)).alias("hi")))
    lvl = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("L")
    per_level = runs.select("name", "version", "lo", "hi", lvl)
    size = F.expr("shiftleft(CAST(1 AS BIGINT), L)")
    parent = F.expr("shiftleft(CAST(1 AS BIGINT), L + 1)")
    i1 = F.ceil(F.col("lo") / size).cast("long")
    i2 = (F.floor(F.col("hi") / size) - 1).cast("long")
    p1 = F.ceil(F.col("lo") / parent).cast("long")
    p2 = (F.floor(F.col("hi") / parent) - 1).cast("long")
    cand = per_level.select("name", "version", "L", i1.alias("i1"), i2.alias("i2"), p1.alias("p1"),
                            p2.alias("p2"))
    cand = cand.select("name", "version", "L", "i1", "i2", "p1", "p2",
                       F.explode(F.array_distinct(F.array("i1", "i2"))).alias("idx"))
    blocks = (cand.where((F.col("idx") >= F.col("i1")) & (F.col("idx") <= F.col("i2"))
                         & ~((F.floor(F.col("idx") / 2) >= F.col("p1")) & (F.floor(F.col("idx") / 2) <= F.col("p2"))))
              .groupBy("name", "L", "idx").agg(F.max("version").alias("best")))
    probes = ev.select("seq", "name", lvl, "r").select(
        "seq", "name", "L", F.expr("shiftright(r, L)").alias("idx"))
    hits = (probes.join(blocks, ["name", "L", "idx"])
            .groupBy("seq").agg(F.max("best").alias("production_version")))
    return (ev.join(hits, "seq", "left")
            .select("seq", "name", "action", F.col("production_version").cast("int").alias("production_version")))
