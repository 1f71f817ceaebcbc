"""Run-log snapshots merged increment by increment equal one full pass.
The log rows are made up for the test."""

import random

from pyspark.sql import functions as F

from berth.operators import history


def made_up_log(spark, n=300, seed=5):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(1, 10 * n), n):
        run = "hot" if rng.random() < 0.4 else f"r{rng.randint(1, 6)}"
        key = rng.choice(["accuracy", "Accuracy ", "maxDepth", "maxBins"])
        kind = "metric" if "ccuracy" in key else "param"
        rows.append((seq, "2025-01-01 00:00:00", "/exp", run, "tree", kind, key, str(rng.random()), None))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "seq long, logged_at string, experiment string, run_id string, run_name string, "
                                     "kind string, key string, value string, step long")
    return df.withColumn("logged_at", F.to_timestamp("logged_at"))


def test_incremental_snapshot_equals_full_pass(spark):
    log = made_up_log(spark)
    full = sorted(history.snapshot(log).collect())
    for parts in (2, 5):
        pieces = log.withColumn("_p", F.abs(F.hash("seq", F.lit(parts))) % parts)
        current = seen = None
        for i in range(parts):
            increment = pieces.where(F.col("_p") == i).drop("_p")
            current, fresh = history.merge_snapshot(current, seen, increment)
            seen = fresh if seen is None else seen.unionByName(fresh)
        assert sorted(current.collect()) == full
